"""Data Vault hash keys.

A hash key is the lower-case hex SHA-256 of the UTF-8 text of its arguments,
joined with no separator by default. Each argument is rendered as text so
that keys stay equal to those already stored in the vault: integers in decimal, timestamps as
``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` only when the fraction is not zero,
dates as ``yyyy-MM-dd`` and NULL as ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import timestamp_text

NULL_TEXT = "None"


def key_text(c: Column, data_type: T.DataType) -> Column:
    """One hash argument as text."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        text = timestamp_text(c)
    elif isinstance(data_type, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    else:
        text = c.cast(T.StringType())
    return F.coalesce(text, F.lit(NULL_TEXT))


def hash_key(df: DataFrame, *columns: str, sep: str = "") -> Column:
    """SHA-256 hash key over ``columns`` of ``df``.

    ``sep`` joins the arguments; the default empty separator keeps parity with
    existing keys, where ``(1, 23)`` and ``(12, 3)`` hash alike. Pass a
    separator for new composite keys.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [key_text(F.col(c), types[c]) for c in columns]
    joined = parts[0] if len(parts) == 1 else F.concat_ws(sep, *parts)
    return F.sha2(joined, 256)


def hash_value(c: Column, data_type: T.DataType) -> Column:
    """Hash key of a single column expression of a known type."""
    return F.sha2(key_text(c, data_type), 256)
