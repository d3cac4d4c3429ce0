"""Intermediate tables of one run, written to the cluster's shared folder so that lost executors cost no rework."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.sinks import new_run_dir

# A broadcast set of ids holds at most this many rows (about 50 MB in memory); larger sets are joined by shuffle.
BROADCAST_IDS = 1_000_000


class Workspace:
    """A fresh folder for one run's tables; nothing outside it is written."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self.tables = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back: later steps start from files, not from its plan."""
        self.tables += 1
        path = f"{self.root}/{self.tables:03d}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def keep_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids`` (distinct, already saved): a broadcast only after counting them."""
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_semi")
