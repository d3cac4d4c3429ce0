"""Dense surrogate ids, as a database serial column would assign them.

``monotonically_increasing_id`` leaves gaps and a global ``row_number`` runs in
one task. Instead rows are range-partitioned on the ordering columns and numbered
within their range; that numbering is checkpointed to the shared checkpoint
folder, so the per-range counts are taken from exactly the stored rows (range
ids come from the task's partition, which adaptive execution may otherwise
plan differently in two branches of one query). A small broadcast table of
running offsets then turns local numbers into global ones. The id of a row is
its rank in the total order plus the start value, so it does not depend on how
the input was split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_id_bucket"
_LOCAL = "_id_local"
_OFFSET = "_id_offset"


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str],
    start: int = 0,
    id_col: str = "id",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start+1 .. start+n, numbering rows in ``order_by`` order.

    ``order_by`` should identify rows uniquely; ties are broken by the
    remaining columns so the numbering stays reproducible. The offsets table
    has one row per range, so its size is bounded by ``num_ranges``.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(order_by) + [c for c in df.columns if c not in order_by]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_BUCKET, F.spark_partition_id())
    )
    numbered = ranged.withColumn(
        _LOCAL,
        F.monotonically_increasing_id() - F.shiftleft(F.col(_BUCKET).cast("long"), 33),
    ).checkpoint(eager=True)
    running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy(_BUCKET)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(_BUCKET, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias(_OFFSET))
    )
    return numbered.join(F.broadcast(offsets), _BUCKET).select(
        *df.columns,
        (F.lit(start) + F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long").alias(id_col),
    )
