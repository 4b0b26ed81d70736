"""Crawls watched while their pages arrive.

Pages come as a growing set of Parquet files, in any order, some of them twice
and some days late. They are counted per source and hour of their fetch. Counts
and the ids of pages seen are kept in the state store without a watermark, so a
late page still counts in its hour. After each micro-batch the whole table of
counts, a row per source and hour, is published as one load named after the
batch: a restart neither loses nor doubles a page.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions import html as H
from vitrine.operators import crawl as X
from vitrine.session import ship_package
from vitrine.sinks.store import Store, Write

COUNTED = "source string, fetched_at timestamp, failed boolean, listed boolean, cards long"


def count_cards(batches):
    """mapInArrow body: the number of cards on each page that has a body."""
    import pyarrow as pa
    selectors = {X.BOOKS: H.css(H.BOOK_CARD), X.VEHICLES: H.css(H.AD_CARD)}
    for b in batches:
        cards = [len(selectors[source].all(H.parse(body))) if body else 0
                 for source, body in zip(b.column("source").to_pylist(), b.column("html").to_pylist())]
        yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("source", "fetched_at", "failed", "listed")), pa.array(cards, pa.int64())],
                                         ["source", "fetched_at", "failed", "listed", "cards"])


def crawl_hours(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """source, hour, pages, failed, empty, cards of pages that arrive as a
    stream (or all at once). Pages of unknown crawls are left out."""
    ship_package(pages.sparkSession)
    failed = F.col("html").isNull() | (F.coalesce("status", F.lit(0)) != 200)
    listed = (F.col("kind") == "list") & ~failed
    # Only list pages that can hold a card are parsed.
    marked = F.col("html").contains(X.PAGE_MARKERS["list", X.BOOKS]) | F.col("html").contains(X.PAGE_MARKERS["list", X.VEHICLES])
    known = (pages.dropDuplicates(["page_id"]).join(requests.select("crawl_id", "source"), "crawl_id")
             .select("source", "fetched_at", failed.alias("failed"), listed.alias("listed"), F.when(listed & marked, F.col("html")).alias("html")))
    counted = known.mapInArrow(count_cards, COUNTED)
    return (counted.groupBy("source", F.date_trunc("hour", "fetched_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("pages"), F.count_if("failed").alias("failed"),
                 F.count_if(F.col("listed") & (F.col("cards") == 0)).alias("empty"), F.sum("cards").alias("cards")))


def watch(hours: DataFrame, store: Store, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the store's ``crawl_hours`` up to date with the stream's counts."""
    def publish(counts: DataFrame, batch: int) -> None:
        store.publish(f"crawl-hours-{batch}", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), Write("crawl_hours", counts))

    writer = hours.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
