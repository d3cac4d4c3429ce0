"""Held-out rows and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 30


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``part`` modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def sample_by_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of ``key``; all rows of a smaller class."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0)
    for value, n in sorted(counts.items()):
        share = F.when(F.col(label) == value, int(min(1.0, per_class / n) * BUCKETS)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(BUCKETS)) < share)
