"""Rendering values as staging text and reading text back into typed values.

Staging keeps values as text, as the source systems delivered them; the
readers below turn that text into typed values only when it has exactly the
expected shape, and give NULL otherwise, so a single bad value never fails a
load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text shapes for times and dates.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DATE_OR_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
EPOCH = "1970-01-01 00:00:00"


def datetime_pattern(max_fraction_digits: int = 6) -> str:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction of 1..n digits."""
    return r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,%d})?$" % max_fraction_digits


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_timestamp(c: Column | str, max_fraction_digits: int = 6) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss[.f]`` to ``timestamp_ntz``.

    Fractions longer than microseconds are cut, not rounded. Any other shape,
    or an impossible date such as February 30th, gives NULL.
    """
    c = _col(c)
    return F.when(
        c.rlike(datetime_pattern(max_fraction_digits)), c.try_cast(T.TimestampNTZType())
    )


def read_date(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` to a date; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast(T.DateType()))


def read_date_or_timestamp(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` to ``timestamp_ntz``."""
    c = _col(c)
    return F.when(c.rlike(DATE_OR_DATETIME_PATTERN), c.try_cast(T.TimestampNTZType()))


def oid(c: Column | str) -> Column:
    """Extended JSON ObjectId ``{"$oid": "..."}`` to its 24-character text."""
    return _col(c).getField("$oid")


def bdate(c: Column | str) -> Column:
    """Extended JSON date ``{"$date": {"$numberLong": ms}}`` to ``timestamp_ntz``.

    The milliseconds count from the UTC epoch; the result does not depend on
    the session time zone.
    """
    millis = _col(c).getField("$date").getField("$numberLong").try_cast(T.LongType())
    return F.timestamp_add("MILLISECOND", millis, F.lit(EPOCH).cast(T.TimestampNTZType()))


def as_text(c: Column | str, data_type: T.DataType) -> Column:
    """Render a typed value as staging text; timestamps are kept as they are.

    Integers render in decimal digits and decimals keep their scale, so
    ``10.50`` stays ``10.50``. NULL stays NULL.
    """
    c = _col(c)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return c
    if isinstance(data_type, T.StringType):
        return c
    return c.cast(T.StringType())


def timestamp_text(c: Column | str) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` only when the fraction is not zero."""
    c = _col(c)
    whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return F.when(
        F.date_format(c, "SSSSSS") == F.lit("000000"), whole
    ).otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def truncate_to_second(c: Column | str) -> Column:
    """Cut a ``timestamp_ntz`` to whole seconds, keeping the type."""
    return F.date_trunc("second", _col(c)).cast(T.TimestampNTZType())
