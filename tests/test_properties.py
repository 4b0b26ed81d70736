"""Properties of the cleaning and statistics jobs on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine.operators import clean as C
from vitrine.operators import stats as S

# Text that looks like scraped fields, plus arbitrary Unicode and odd spacing.
field = st.one_of(
    st.none(),
    st.text(max_size=30),
    st.sampled_from(["", " ", "nan", "2011 Kia Rio", "1 500 000 FCFA", "0", "N/A (Diesel)",
                     "Land Rover", "2008", " 2015 LAND ROVER\t", "Prix sur demande",
                     "99999999999999999999999", "( )", "manuelle "]),
)
ad = st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(1, 5), field, field, field,
               field, field, field, field)
SCHEMA = ("crawl_id long, page long, position long, title string, region string, price string, "
          "mileage string, gearbox string, fuel string, posted string")
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _unique(rows):
    seen, out = set(), []
    for r in rows:
        if r[:3] not in seen:
            seen.add(r[:3])
            out.append(r)
    return out


@FAST
@given(st.lists(ad, min_size=1, max_size=40))
def test_cleaning_never_throws_and_ignores_partitioning(spark, rows):
    rows = _unique(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    one = sorted(map(tuple, C.clean_vehicles(df.coalesce(1)).collect()), key=repr)
    many = sorted(map(tuple, C.clean_vehicles(df.repartition(5)).collect()), key=repr)
    assert one == many
    # Deduplication leaves no two rows with the same key in a crawl.
    keys = [(r[0], r[12], r[6], r[7]) for r in one]
    assert len(keys) == len(set(keys))


@FAST
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), min_size=0, max_size=60))
def test_histogram_bins_sum_to_value_count(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = S.histogram(df, "x", "n").collect()
    present = [v for v in values if v is not None]
    if not present:
        assert rows == []
    else:
        assert len(rows) == 30
        assert sum(r.n for r in rows) == len(present)
        assert all(r.lower < r.upper for r in rows)


@FAST
@given(st.lists(st.tuples(st.integers(1, 2), st.text(max_size=8), st.text(max_size=5)),
                min_size=1, max_size=30))
def test_book_dedupe_is_idempotent(spark, items):
    rows = [(c, 1, i + 1, t, "£1.00", "In stock", "One", None, None, None, None, u, 20)
            for i, (c, t, u) in enumerate(items)]
    df = spark.createDataFrame(rows, "crawl_id long, page long, position long, title string, "
                                     "price string, availability string, rating string, "
                                     "review_count string, description string, category string, "
                                     "tax string, url string, items_on_page long")
    once = C.keep_first(C.typed_books(df), C.BOOK_DEDUPE_KEYS)
    twice = C.keep_first(once, C.BOOK_DEDUPE_KEYS)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    # One row per crawl, stripped title (Python's whitespace) and url.
    assert once.select(F.count(F.lit(1))).first()[0] == len({(c, t.strip(), u) for c, t, u in items})
