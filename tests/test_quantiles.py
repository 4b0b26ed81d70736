"""Distributed percentiles against a brute-force computation."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from vitrine.operators.quantiles import bucket_quantiles, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]
FAST = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


def _brute(values, p):
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi:
        return xs[lo]
    return (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


def _check(spark, rows, partitions, quantiles=exact_quantiles, error=1e-12):
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    got = {r["g"]: r for r in quantiles(df, ["g"], "v", PROBS, [f"q{i}" for i in range(5)],
                                        count_name="n").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(PROBS):
            assert math.isclose(got[g][f"q{i}"], _brute(vals, p), rel_tol=error, abs_tol=1e-12)


@FAST
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float),
                                    st.floats(-1e6, 1e6, allow_nan=False))),
                min_size=1, max_size=60),
       st.integers(1, 7))
def test_matches_sorted_lists(spark, rows, partitions):
    _check(spark, rows, partitions)


def test_hot_group_spanning_partitions(spark):
    # A group holding most rows, repeated values, a single-row group, a
    # group with only NULL values and a NULL group key.
    rows = [("hot", float(i % 97)) for i in range(3000)] + [("hot", None)] * 5
    rows += [("solo", 4.5), ("empty", None), (None, 1.0), (None, 3.0), ("pair", 1.0), ("pair", 2.0)]
    _check(spark, rows, 8)


def test_global_quantile_of_no_values_is_empty(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, [], "v", [0.5], ["m"]).collect() == []
    one = spark.createDataFrame([(2.0,), (8.0,)], "v double")
    assert exact_quantiles(one, [], "v", [0.5], ["m"]).collect()[0]["m"] == 5.0


def test_bucket_quantiles_stay_close_in_groups_of_any_size(spark):
    rows = [(f"g{n}", 5.0 + 0.25 * i * i) for n in (1, 2, 3, 4, 5, 400) for i in range(n)]
    _check(spark, rows, 3, bucket_quantiles, error=0.004)


def test_exact_quantiles_do_not_depend_on_exchange_reuse(spark):
    rows = spark.range(0, 400_000, 1, 8).selectExpr("id % 3 g", "pmod(xxhash64(id), 1000003) / 7 v")
    expected = {r.g: r.m for r in rows.groupBy("g").agg(F.expr("percentile(v, 0.5) m")).collect()}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = {r.g: r.m for r in exact_quantiles(rows, ["g"], "v", [0.5], ["m"]).collect()}
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        assert got.keys() == expected.keys()
        assert all(math.isclose(got[g], expected[g], rel_tol=1e-12) for g in got)
