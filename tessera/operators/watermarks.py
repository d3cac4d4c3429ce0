"""High-water marks of the incremental loads, one per source system.

The relational log's mark is its largest ``time`` at full precision. The
document store's mark is the largest ``update_time`` cut to seconds, never
below a fixed floor. Marks are kept in a small append-only table of
``(source, watermark, committed_at)``; the current mark of a source is its
latest entry, so updating one source never touches the other, and a mark is
committed only after the data it covers has been written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import bdate, truncate_to_second
from tessera.sources.tables import read_if_written

# Lowest document watermark the loader ever stores.
DOCUMENT_FLOOR = dt.datetime(2010, 4, 22, 10, 7, 2)
LOG_SOURCE = "postgres"
DOCUMENT_SOURCE = "mongo"
STORE_SCHEMA = "source string, watermark timestamp_ntz, committed_at timestamp_ntz"


def log_watermark(log: DataFrame) -> DataFrame:
    """One row: the largest log time, NULL for an empty log."""
    return log.agg(F.max("time").alias("watermark"))


def document_max_time(*collections: DataFrame) -> DataFrame:
    """One row: the largest update time over the collections, cut to seconds (NULL when empty)."""
    times = None
    for docs in collections:
        t = docs.select(bdate("update_time").alias("t"))
        times = t if times is None else times.unionByName(t)
    return times.agg(truncate_to_second(F.max("t")).alias("watermark"))


def document_watermark(*collections: DataFrame) -> DataFrame:
    """One row: the document mark, never below the floor, even with no documents."""
    floor = F.lit(DOCUMENT_FLOOR).cast(T.TimestampNTZType())
    return document_max_time(*collections).select(F.greatest(F.col("watermark"), floor).alias("watermark"))


def loaded_document_watermark(*collections: DataFrame) -> DataFrame:
    """The document mark of loaded rows: NULL when nothing was loaded, else at least the floor."""
    floor = F.lit(DOCUMENT_FLOOR).cast(T.TimestampNTZType())
    w = F.col("watermark")
    return document_max_time(*collections).select(F.when(w.isNotNull(), F.greatest(w, floor)).alias("watermark"))


class WatermarkStore:
    """Append-only table of marks under ``path``; the latest entry per source is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        written = read_if_written(self.spark, self.path, STORE_SCHEMA)
        return self.spark.createDataFrame([], STORE_SCHEMA) if written is None else written

    def current(self) -> DataFrame:
        latest = Window.partitionBy("source").orderBy(F.desc("committed_at"))
        return (
            self.entries()
            .withColumn("_r", F.row_number().over(latest))
            .where("_r = 1")
            .select("source", "watermark")
        )

    def get(self, source: str):
        row = self.current().where(F.col("source") == source).first()
        return None if row is None else row["watermark"]

    def set(self, source: str, mark: DataFrame | dt.datetime | None) -> None:
        """Commit ``mark`` (a time, or one row with column ``watermark``) for ``source``; a NULL mark is not stored."""
        value = mark.first()["watermark"] if isinstance(mark, DataFrame) else mark
        if value is None:
            return
        self.spark.createDataFrame(
            [(source, value, dt.datetime.now())], STORE_SCHEMA
        ).write.mode("append").parquet(self.path)

    def advance(self, source: str, mark: DataFrame | dt.datetime | None) -> None:
        """Commit ``mark`` only if it is later than the stored one, so a repeated or late batch never moves it back."""
        value, stored = mark.first()["watermark"] if isinstance(mark, DataFrame) else mark, self.get(source)
        if value is not None and (stored is None or value > stored):
            self.set(source, value)
