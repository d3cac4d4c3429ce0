"""Data Vault of the messenger: hubs, satellites and links.

Every row carries ``source`` and ``load_date``. Three builders cover all nine
tables; the presets below fix the key and attribute columns of each table. Hash keys
follow :mod:`tessera.functions.hashing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import hash_key

SOURCE = "source_system"


def _audit(load_ts):
    return [F.lit(SOURCE).alias("source"), F.lit(load_ts).cast(T.TimestampNTZType()).alias("load_date")]


def hub(df: DataFrame, key: str, hash_name: str, columns: dict[str, str], load_ts, distinct_on: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct business key: its hash, then ``columns`` (output -> input)."""
    rows = df.dropDuplicates(list(distinct_on or [key]))
    return rows.select(
        hash_key(rows, key).alias(hash_name), *[F.col(src).alias(out) for out, src in columns.items()], *_audit(load_ts)
    )


def satellite(df: DataFrame, key: str, hash_name: str, columns: dict, load_ts, distinct_on: Sequence[str] | None = None) -> DataFrame:
    """Descriptive columns under the hub key; ``columns`` maps output -> input column or Column."""
    rows = df.dropDuplicates(list(distinct_on)) if distinct_on else df
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    return rows.select(hash_key(rows, key).alias(hash_name), *cols, *_audit(load_ts))


def link(
    df: DataFrame,
    link_name: str,
    link_key: Sequence[str],
    refs: dict[str, str],
    load_ts,
    sep: str = "",
    distinct_on: Sequence[str] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Link rows: a key hashed from ``link_key`` and one hash per referenced hub."""
    rows = df
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    if distinct_on:
        rows = rows.dropDuplicates(list(distinct_on))
    return rows.select(
        hash_key(rows, *link_key, sep=sep).alias(link_name),
        *[hash_key(rows, src).alias(out) for out, src in refs.items()],
        *_audit(load_ts),
    )


def hub_people(people: DataFrame, load_ts) -> DataFrame:
    return hub(people, "id", "hk_person_id", {"person_id": "id"}, load_ts)


def hub_groups(groups: DataFrame, load_ts) -> DataFrame:
    return hub(groups, "id", "hk_group_id", {"group_id": "id", "created_date": "created_date"}, load_ts)


def hub_messages(chats: DataFrame, load_ts) -> DataFrame:
    return hub(chats, "msg_id", "hk_msg_id", {"msg_id": "msg_id", "msg_time": "msg_time"}, load_ts)


def sat_person(people: DataFrame, load_ts) -> DataFrame:
    return satellite(
        people,
        "id",
        "hk_person_id",
        {
            "name": "name",
            "date_of_birthday": "date_of_birthday",
            "country": "country",
            "phone": "phone",
            "email": "e_mail",
        },
        load_ts,
    )


def sat_group(groups: DataFrame, load_ts) -> DataFrame:
    return satellite(groups, "id", "hk_group_id", {"title": "group_name", "status": F.lit("active")}, load_ts)


def sat_message(chats: DataFrame, load_ts) -> DataFrame:
    return satellite(
        chats,
        "msg_id",
        "hk_msg_id",
        {"text_msg": "text_message", "msg_from": "msg_from", "msg_to": "msg_to", "status": F.lit("sent")},
        load_ts,
        distinct_on=["msg_id"],
    )


def link_group_message(chats: DataFrame, load_ts, sep: str = "") -> DataFrame:
    return link(
        chats,
        "hk_L_group_id",
        ["msg_id", "msg_group_id"],
        {"hk_group_id": "msg_group_id", "hk_msg_id": "msg_id"},
        load_ts,
        sep=sep,
        distinct_on=["msg_id", "msg_group_id"],
        required=["msg_group_id"],
    )


def link_group_owner(groups: DataFrame, load_ts, key: Sequence[str] = ("owner_id",), sep: str = "") -> DataFrame:
    """Owner link; its key is the owner alone by default, so it repeats for owners of several groups."""
    return link(
        groups,
        "hk_L_owner_id",
        list(key),
        {"hk_person_id": "owner_id", "hk_group_id": "id"},
        load_ts,
        sep=sep,
        required=["owner_id"],
    )


def link_person_message(chats: DataFrame, load_ts, sep: str = "") -> DataFrame:
    """Sender link; recipients get none."""
    return link(
        chats,
        "hk_L_person_chat",
        ["msg_id", "msg_time"],
        {"hk_person_id": "msg_from", "hk_msg_id": "msg_id"},
        load_ts,
        sep=sep,
        distinct_on=["msg_id"],
        required=["msg_from"],
    )


def message_archive(tables: dict[str, DataFrame]) -> DataFrame:
    """Every message with the names behind its keys, from vault tables named as their functions here.

    Groups get their title and owner before they meet the messages, so the
    busiest group's messages are joined to one small table. Messages without a
    recipient or group are joined under keys of their own, which match nothing:
    under a common one they would all be read by one task.
    """
    own = F.concat(F.lit("none-"), "hk_msg_id")
    names = tables["sat_person"].dropDuplicates(["hk_person_id"]).select("hk_person_id", "name")
    owners = tables["link_group_owner"].dropDuplicates(["hk_group_id"]).select("hk_group_id", "hk_person_id").join(names, "hk_person_id")
    groups = tables["hub_groups"].select("hk_group_id", "group_id").join(
        tables["sat_group"].dropDuplicates(["hk_group_id"]).select("hk_group_id", F.col("title").alias("group_title")), "hk_group_id", "left").join(
        owners.select("hk_group_id", F.col("name").alias("owner_name")), "hk_group_id", "left")
    messages = tables["hub_messages"].select("hk_msg_id", "msg_id", "msg_time").join(
        tables["sat_message"].dropDuplicates(["hk_msg_id"]).select("hk_msg_id", "text_msg", "msg_from", "msg_to"), "hk_msg_id", "left").join(
        tables["link_group_message"].dropDuplicates(["hk_msg_id"]).select("hk_msg_id", "hk_group_id"), "hk_msg_id", "left")
    for role, person in (("author", "msg_from"), ("recipient", "msg_to")):
        known = F.when(F.col(person).isNotNull(), hash_key(messages, person))
        messages = messages.withColumn("hk_person_id", F.coalesce(known, own)).join(names, "hk_person_id", "left").drop(
            "hk_person_id").withColumnsRenamed({"name": f"{role}_name", person: f"{role}_id"})
    return messages.withColumn("hk_group_id", F.coalesce("hk_group_id", own)).join(groups, "hk_group_id", "left").select(
        "msg_id", "msg_time", "author_id", "author_name", "recipient_id", "recipient_name", "group_id", "group_title", "owner_name",
        F.col("text_msg").alias("text"))
