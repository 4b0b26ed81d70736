"""Dashboards as one long table.

A dashboard is several small tables of different shapes. ``long_report``
stacks them into one table with a fixed schema, one row per chart cell:
``chart`` (table name), ``row`` (rank, bin or point where the chart has one),
``label`` (the category drawn, if any), ``measure`` (column name) and
``value`` (as double).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "chart string, row long, label string, measure string, value double"


def long_report(parts: dict[str, tuple[DataFrame, str | None, str | None, list[str]]]) -> DataFrame:
    frames = []
    for chart, (df, row_col, label_col, measures) in parts.items():
        row = F.col(row_col).cast("long") if row_col else F.lit(None).cast("long")
        label = F.col(label_col).cast("string") if label_col else F.lit(None).cast("string")
        cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                          for m in measures])
        frames.append(df.select(F.lit(chart).alias("chart"), row.alias("row"), label.alias("label"),
                                F.inline(cells)))
    return reduce(DataFrame.unionByName, frames)
