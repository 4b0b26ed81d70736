"""Feedback responses scored and validated as they arrive.

The source is a growing set of Parquet files of responses. A response can be
delivered more than once (identical copies), in any order and days late, so:

* re-deliveries are dropped by ``dropDuplicates(response_id)``, whose state is
  kept per key in the state store (no watermark: a late copy must still be
  recognised);
* results go to a file sink that, with the checkpoint, commits each
  micro-batch exactly once, so a restart after a stop neither loses nor
  doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vitrine.operators import feedback as FB


def response_stream(spark: SparkSession, source: str, schema: StructType,
                    name_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame over the Parquet response files in folder
    ``source`` (only those whose name matches ``name_glob``, if given)."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def scored(stream: DataFrame) -> DataFrame:
    return FB.score(FB.dedupe_responses(stream))


def violations(stream: DataFrame) -> DataFrame:
    return FB.violations(FB.dedupe_responses(stream))


def start(result: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Append ``result`` to Parquet files under ``sink``; progress and
    deduplication state live under ``checkpoint``."""
    w = (result.writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_until_caught_up(result: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    q = start(result, sink, checkpoint, available_now=True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
