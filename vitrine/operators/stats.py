"""Dashboard statistics as distributed aggregations.

Each chart of the dashboard becomes the table of numbers it draws. Global
statistics (min, max, count, deviation) are scalar subqueries that Spark
evaluates once and inlines, so no job joins a statistic back onto the rows.
Every aggregation here combines partial results map-side before its shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.quantiles import exact_quantiles

HIST_BINS = 30
DENSITY_POINTS = 200
WHISKER_IQR = 1.5


def facet_filter(df: DataFrame, column: str, choices: list[str] | None) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``choices``; no choice keeps all."""
    if not choices:
        return df
    return df.where(F.col(column).isin(list(choices)))


def facet_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of ``column`` offered as choices (no NULL, no '')."""
    return (df.select(column).where(F.col(column).isNotNull() & (F.col(column) != ""))
            .distinct().orderBy(column))


def top_n(df: DataFrame, column: str, n: int = 10, count_name: str = "count",
          exclude: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` most frequent non-NULL values of ``column`` with a 1-based
    rank; ties go to the smaller value in binary order."""
    keep = F.col(column).isNotNull()
    if exclude:
        keep = keep & ~F.col(column).isin(*exclude)
    counts = df.where(keep).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(column)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(column)))
    return top.select(rank.cast("long").alias("rank"), column, count_name)


def histogram(df: DataFrame, column: str, count_name: str = "count",
              bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bins over the observed range of the non-NULL values.

    bin = min(bins - 1, floor((x - lo) * bins / (hi - lo))); a constant column
    is widened by 0.5 on each side. Empty bins are kept; no values, no rows.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo0, hi0, n = stats.select("lo").scalar(), stats.select("hi").scalar(), stats.select("n").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    binned = values.select(
        F.least(F.floor((F.col("x") - lo) * bins / (hi - lo)), F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = df.sparkSession.range(bins).withColumnRenamed("id", "bin").where(n > 0)
    width = (hi - lo) / bins
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("long").alias("bin"),
                    (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))


def kernel_partial_sums(batches, points: int):
    """mapInArrow body: this task's kernel sums at every grid point.

    Input rows: distinct value ``x``, its count ``c`` and the grid start,
    step and bandwidth. Output: at most ``points`` rows (point, k).
    """
    import numpy as np
    import pyarrow as pa
    acc = None
    for b in batches:
        if b.num_rows == 0:
            continue
        x = b.column("x").to_numpy(zero_copy_only=False)
        c = b.column("c").to_numpy(zero_copy_only=False)
        lo, step, h = (b.column(n)[0].as_py() for n in ("lo", "step", "h"))
        grid = lo + np.arange(points) * step
        for s in range(0, len(x), 2048):
            z = (grid[None, :] - x[s:s + 2048, None]) / h
            part = (c[s:s + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0)
            acc = part if acc is None else acc + part
    if acc is not None:
        yield pa.RecordBatch.from_pydict({"point": np.arange(points, dtype=np.int64), "k": acc})


def kernel_density(df: DataFrame, column: str, points: int = DENSITY_POINTS,
                   bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on a regular grid.

    h = s * n^(-1/5); g_i = lo + i * (hi - lo) / (points - 1);
    density(g) = sum exp(-((g - x) / h)^2 / 2) / (n h sqrt(2 pi));
    curve = density * n * (hi - lo) / bins (the histogram's scale).
    Values are first counted per distinct value (partial aggregation). Each
    task then adds up the weighted kernels of its distinct values at every
    grid point with numpy and emits ``points`` partial sums, which Spark
    adds up per point; the work is points x distinct values, spread over all
    tasks, and the final shuffle carries ``points`` rows per task. No rows
    when n < 2 or s = 0.
    """
    from vitrine.session import ship_package
    ship_package(df.sparkSession)
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                       F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    n, s = stats.select("n").scalar(), stats.select("s").scalar()
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / (points - 1)

    counted = values.groupBy("x").agg(F.count(F.lit(1)).cast("double").alias("c"))
    framed = counted.select("x", "c", lo.alias("lo"), step.alias("step"), h.alias("h")) \
        .where((F.col("h") > 0) & (n >= 2))
    sums = (framed.mapInArrow(lambda it: kernel_partial_sums(it, points), "point long, k double")
            .groupBy("point").agg(F.sum("k").alias("k")))
    density = F.col("k") / (n * h * math.sqrt(2 * math.pi))
    return sums.select(F.col("point").cast("long").alias("point"),
                       (lo + F.col("point") * step).alias("x"),
                       density.alias("density"),
                       (density * n * (hi - lo) / bins).alias("curve"))


def _whiskers(rows: DataFrame, group: str, value: str, quart: DataFrame) -> DataFrame:
    """Whiskers reach the most extreme values within 1.5 IQR of the box and
    never end inside it. ``quart`` has one row per group; Spark chooses the
    join by its size."""
    fenced = rows.join(quart, group)
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - WHISKER_IQR * iqr
    hi_fence = F.col("q3") + WHISKER_IQR * iqr
    w = fenced.groupBy(group).agg(
        F.min(F.when(F.col(value) >= lo_fence, F.col(value))).alias("_wl"),
        F.max(F.when(F.col(value) <= hi_fence, F.col(value))).alias("_wh"))
    return (quart.join(w, group)
            .select(group, "books", "q1", "median", "q3",
                    F.least("_wl", "q1").alias("whisker_low"),
                    F.greatest("_wh", "q3").alias("whisker_high")))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles (linear interpolation at p * (n - 1)) and whiskers per group,
    over rows where both columns are non-NULL. No group is gathered in one
    task."""
    rows = df.select(group, F.col(value).cast("double").alias(value)).where(
        F.col(group).isNotNull() & F.col(value).isNotNull())
    quart = exact_quantiles(rows, [group], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], count_name="books")
    return _whiskers(rows, group, value, quart)


def box_outliers(df: DataFrame, group: str, value: str, keys: list[str],
                 stats: DataFrame | None = None) -> DataFrame:
    """Rows whose value lies beyond their group's whiskers."""
    stats = stats if stats is not None else box_stats(df, group, value)
    rows = df.select(*keys, group, F.col(value).cast("double").alias(value)).where(
        F.col(group).isNotNull() & F.col(value).isNotNull())
    j = rows.join(stats.select(group, "whisker_low", "whisker_high"), group)
    return (j.where((F.col(value) < F.col("whisker_low")) | (F.col(value) > F.col("whisker_high")))
            .select(*keys, group, value))


def share_by(df: DataFrame, column: str, null_label: str, count_name: str) -> DataFrame:
    """Count and percentage (one decimal) of rows per label; NULL counts as
    ``null_label``. The total is summed over the few labels, so the rows are
    read once."""
    counts = (df.groupBy(F.coalesce(F.col(column), F.lit(null_label)).alias(column))
              .agg(F.count(F.lit(1)).alias(count_name)))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(column, count_name,
                         F.round(F.col(count_name) * 100.0 / total, 1).alias("share"))
