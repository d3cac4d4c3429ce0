"""Staging: values as text with audit columns, and typing against a declared schema.

Staged rows carry ``inserted_at`` (the load time of their batch) and ``flag``
(processed by the star). Typed staging matches columns by name, casts them, and
sends rows holding unreadable values to a quarantine with their raw text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import as_text


def stage_as_text(df: DataFrame) -> DataFrame:
    """Every column as text, except timestamps; NULL stays NULL."""
    return df.select(*[as_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def stamp_audit(df: DataFrame, load_ts) -> DataFrame:
    """Mark a batch: ``inserted_at`` = ``load_ts``, ``flag`` = false."""
    return df.withColumns(
        {
            "inserted_at": F.lit(load_ts).cast(T.TimestampNTZType()),
            "flag": F.lit(False),
        }
    )


def conform(
    raw: DataFrame,
    schema: T.StructType,
    readers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Type ``raw`` text columns into ``schema``, matching names, in schema order.

    ``readers`` gives a parsing expression per column; other columns are cast
    with ``try_cast``. Returns ``(typed, quarantine)``: every row typed, with
    unreadable values as NULL, and the raw rows that held such a value, with
    ``bad_columns`` naming them.
    """
    readers = readers or {}
    present = {c.lower(): c for c in raw.columns}
    typed_cols, bad_flags = [], []
    for f in schema.fields:
        name = present.get(f.name.lower())
        if name is None:
            typed_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f"`{name}`")
        if f.name in readers:
            value = readers[f.name](src)
        elif isinstance(f.dataType, T.StringType):
            value = src.cast(T.StringType())
        else:
            value = src.try_cast(f.dataType)
        typed_cols.append(value.alias(f.name))
        bad_flags.append(F.when(src.isNotNull() & value.isNull(), F.lit(f.name)))
    flagged = raw.withColumn("bad_columns", F.array_compact(F.array(*bad_flags)))
    typed = flagged.select(*typed_cols)
    quarantine = flagged.where(F.size("bad_columns") > 0)
    return typed, quarantine
