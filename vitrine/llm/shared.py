"""Intermediate tables in the cluster's shared folder.

A job that reads one result several times, or that iterates, writes it once
under ``spark.checkpoint.dir`` and reads it back, so a lost executor costs a
re-read and the lineage stays short. What was shuffled to make a table is deleted
as soon as the table is written, as later steps read only the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitrine.session import SMALL_BATCHES, checkpoint_root, settings


WHILE_WRITING = SMALL_BATCHES | {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


class Scratch:
    """Tables written by one run of a job."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self.tables: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a scan of what was written."""
        path = shared_path(self.spark, self.purpose)
        with settings(self.spark, WHILE_WRITING):
            df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((kept, path))
        return kept

    def drop(self, *done: DataFrame) -> None:
        """Delete tables of this run that nothing reads any more."""
        for kept, path in [t for t in self.tables if any(t[0] is df for df in done)]:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self.tables = [t for t in self.tables if t[0] is not kept]

    def result(self, df: DataFrame) -> DataFrame:
        """Write the job's result and delete the tables it was made from."""
        before = [kept for kept, _ in self.tables]
        kept = self.keep(df)
        self.drop(*before)
        return kept
