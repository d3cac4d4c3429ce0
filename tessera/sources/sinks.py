"""Writers for warehouse tables.

* ``overwrite`` replaces a table whole.
* ``append_batch`` writes one load batch into its own partition with dynamic
  partition overwrite, so repeating a failed append writes nothing twice.
* ``write_version`` writes a rebuilt table to a new directory and then points
  the table at it, so readers never see a half-written table and an upsert
  never overwrites the files it reads.
* ``add_upserts`` writes only the rows that replace or extend such a table;
  readers put the latest row of each key in place.
* ``append_keyed`` refuses an append whose keys clash with the table's, or
  upserts instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import key_conflicts
from tessera.sources.tables import read_if_written

POINTER = "_current"
POINTER_SCHEMA = "number long, location string, key string"
# A table with more folders of upserted rows than this is written whole by the next upsert.
MOST_UPSERTS = 40


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table, whatever the session says about overwriting partitions."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


BATCH_PARTITION = "load_batch"


def with_batch_partition(df: DataFrame, batch_column: str = "inserted_at") -> DataFrame:
    """Add the text partition value of each row's batch (its load time, to the microsecond)."""
    return df.withColumn(BATCH_PARTITION, F.date_format(F.col(batch_column), "yyyyMMdd'T'HHmmssSSSSSS"))


def append_batch(df: DataFrame, path: str, batch_column: str = "inserted_at") -> None:
    """Write ``df``'s batches into their own partitions, replacing only those partitions."""
    (
        with_batch_partition(df, batch_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_PARTITION)
        .parquet(path)
    )


def overwrite_batches(df: DataFrame, path: str, batch_column: str = "inserted_at") -> None:
    """Replace the whole table with ``df``, one partition per batch."""
    overwrite(with_batch_partition(df, batch_column), path, [BATCH_PARTITION])


def write_version(spark: SparkSession, df: DataFrame, path: str, switch: bool = True) -> str:
    """Write ``df`` under a fresh version directory of ``path``; then point the table at it.

    With ``switch=False`` the pointer is left alone, so several tables can be
    written first and switched together once all writes succeeded.
    """
    version = f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    if switch:
        switch_version(spark, path, version)
    return version


def _pointers(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_written(spark, f"{path.rstrip('/')}/{POINTER}", POINTER_SCHEMA)


def _add_pointer(spark: SparkSession, path: str, number: int, version: str, key: str | None) -> None:
    spark.createDataFrame([(number, version, key)], POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{POINTER}")


def switch_version(spark: SparkSession, path: str, version: str) -> None:
    """Point the table at ``version``: a pointer of the next number is added, so no moment is without one."""
    written = _pointers(spark, path)
    last = None if written is None else written.agg(F.max("number")).first()[0]
    _add_pointer(spark, path, (last or 0) + 1, version, None)


def current_parts(spark: SparkSession, path: str) -> list[Row]:
    """``number, location, key`` of the current version and of the rows upserted into it since; none if the table was never written."""
    written = _pointers(spark, path)
    parts: list[Row] = []
    for row in [] if written is None else written.orderBy("number").collect():
        parts = [*parts, row] if row["key"] else [row]
    return parts


def add_upserts(spark: SparkSession, rows: DataFrame, path: str, key: str, parts: list[Row]) -> list[Row]:
    """Add ``rows``, unique on ``key``, to the table made of ``parts``, in place of its rows of equal key; returns the parts now."""
    version = write_version(spark, rows, path, switch=False)
    added = Row(number=parts[-1]["number"] + 1, location=version, key=key)
    _add_pointer(spark, path, *added)
    return [*parts, added]


def read_parts(spark: SparkSession, parts: list[Row]) -> DataFrame:
    """The table made of a version and the rows upserted into it: of each key the row added last."""
    whole = spark.read.parquet(parts[0]["location"])
    if len(parts) == 1:
        return whole
    key, columns = parts[1]["key"], whole.columns
    added = reduce(DataFrame.unionByName, [spark.read.schema(whole.schema).parquet(p["location"]).withColumn("_number", F.lit(p["number"])) for p in parts[1:]])
    # Rows without a key replace none.
    latest = added.groupBy(key, F.when(F.col(key).isNull(), F.col("_number")).alias("_own")).agg(
        F.max_by(F.struct(*columns), "_number").alias("_row")).select("_row.*")
    return whole.join(latest.select(key), key, "left_anti").select(*columns).unionByName(latest)


def current_location(spark: SparkSession, path: str) -> str | None:
    """Folder of the current version; None only if the table was never written."""
    parts = current_parts(spark, path)
    return parts[0]["location"] if parts else None


def read_version(spark: SparkSession, path: str) -> DataFrame:
    parts = current_parts(spark, path)
    if not parts:
        raise FileNotFoundError(f"no version of {path} has been written")
    return read_parts(spark, parts)


class KeyConflictError(ValueError):
    pass


def append_keyed(spark: SparkSession, staged: DataFrame, batch: DataFrame, key: str, path: str,
                 on_conflict: str = "error", order: str | None = None) -> DataFrame:
    """Append ``batch`` to the keyed table ``staged`` stored versioned at ``path``.

    With ``on_conflict='error'`` a batch that repeats a key writes nothing and
    raises; with ``'upsert'`` batch rows replace staged rows of the same key, and
    of batch rows that repeat a key the one with the largest ``order`` counts.
    Returns the table as written.
    """
    if on_conflict not in ("error", "upsert"):
        raise ValueError(on_conflict)
    if on_conflict == "error":
        if key_conflicts(staged, batch, key).limit(1).count() > 0:
            raise KeyConflictError(f"batch repeats keys of {path}")
        merged = staged.unionByName(batch)
    else:
        batch = batch.distinct()
        if order is None and batch.groupBy(key).count().where("count > 1").limit(1).count() > 0:
            raise KeyConflictError(f"the batch repeats keys; name the column that orders them to upsert {path}")
        latest = batch if order is None else batch.groupBy(key).agg(
            F.max_by(F.struct(*batch.columns), order).alias("_row")).select("_row.*")
        merged = staged.join(latest.select(key), key, "left_anti").unionByName(latest)
    write_version(spark, merged, path)
    return read_version(spark, path)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return location.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(writes: Iterable[Callable[[], object]], max_workers: int = 4) -> list:
    """Run independent writes as concurrent Spark jobs; any failure is raised after all finish."""
    tasks = list(writes)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
