"""Typed staging of the messenger CSV exports.

Columns are matched by header name and cast to the declared types; values that
cannot be read become NULL and their raw rows go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.functions.text import read_date, read_date_or_timestamp, read_timestamp
from tessera.operators.staging import conform

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("registration_date", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("date_of_birthday", T.DateType()),
        T.StructField("phone", T.StringType()),
        T.StructField("e_mail", T.StringType()),
    ]
)
GROUPS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("created_date", T.TimestampNTZType()),
    ]
)
CHATS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("msg_time", T.TimestampNTZType()),
        T.StructField("msg_from", T.LongType()),
        T.StructField("msg_to", T.LongType()),
        T.StructField("text_message", T.StringType()),
        T.StructField("msg_group_id", T.LongType()),
    ]
)

# Declared column widths of the typed staging tables, in characters.
COLUMN_WIDTHS = {
    "people": {"name": 255, "country": 255, "e_mail": 255, "phone": 20},
    "chat_groups": {"group_name": 255},
    "chats": {"text_message": 255},
}


def conform_people(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return conform(
        raw,
        PEOPLE_SCHEMA,
        {"registration_date": read_date_or_timestamp, "date_of_birthday": read_date},
    )


def conform_chat_groups(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return conform(raw, GROUPS_SCHEMA, {"created_date": read_date_or_timestamp})


def conform_chats(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed chats; exactly repeated lines collapse first. Times are cut to microseconds."""
    return conform(raw.distinct(), CHATS_SCHEMA, {"msg_time": lambda c: read_timestamp(c, 9)})


def typed_chats(raw: DataFrame) -> DataFrame:
    """Typed chats without collapsing repeated lines.

    For jobs that count distinct messages or deduplicate on ``msg_id``
    themselves: skipping the whole-row ``distinct`` keeps long message texts
    out of the shuffle and lets the scan read only the columns a job uses.
    """
    return conform(raw, CHATS_SCHEMA, {"msg_time": lambda c: read_timestamp(c, 9)})[0]
