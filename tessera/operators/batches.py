"""Load batches in staging and their processed flags.

A batch is the set of staged rows sharing one ``inserted_at``. Staging files
are never rewritten to flip ``flag``; instead a small ledger records which
batches of which table the star has consumed, and the effective flag is the
stored one or the ledger's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_if_written

LEDGER_SCHEMA = "table_name string, inserted_at timestamp_ntz"


def latest_batch(staged: DataFrame) -> DataFrame:
    """Unprocessed rows of the newest batch; the newest is taken over all rows, processed or not."""
    newest = staged.select(F.max("inserted_at")).scalar()
    return staged.where((F.col("inserted_at") == newest) & ~F.col("flag"))


def pending(staged: DataFrame) -> DataFrame:
    """Every unprocessed row, whatever its batch."""
    return staged.where(~F.col("flag"))


class BatchLedger:
    """Append-only ledger of processed batches stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        written = read_if_written(self.spark, self.path, LEDGER_SCHEMA)
        return self.spark.createDataFrame([], LEDGER_SCHEMA) if written is None else written

    def mark(self, table: str, staged_batch: DataFrame) -> None:
        """Record the batches present in ``staged_batch`` as processed for ``table``."""
        self.mark_all({table: staged_batch})

    def mark_all(self, staged_batches: dict[str, DataFrame]) -> None:
        """Record the batches of several tables in one append (one commit to the ledger)."""
        rows = None
        for table, df in staged_batches.items():
            r = df.select(F.lit(table).alias("table_name"), "inserted_at").distinct()
            rows = r if rows is None else rows.unionByName(r)
        if rows is not None:
            rows.write.mode("append").parquet(self.path)

    def add(self, batches: list[tuple]) -> None:
        """Record ``(table, load time)`` pairs as processed."""
        self.spark.createDataFrame(batches, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
