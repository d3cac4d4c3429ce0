"""Change capture on the relational source.

The source logs every insert and update as a JSON image of the new row in one
append-only table (``id, table_name, time, values``); deletes are not logged.
This module reads the log after a watermark, decodes images by key name into
typed rows, replays versions into current state, upserts them into a snapshot,
and derives change records from two snapshots when no log exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

# Row images of the four logged tables, by key name.
IMAGE_SCHEMAS = {
    "payment": T.StructType(
        [
            T.StructField("payment_id", T.LongType()),
            T.StructField("client_id", T.LongType()),
            T.StructField("dish_id", T.LongType()),
            T.StructField("dish_amount", T.IntegerType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("order_time", T.TimestampNTZType()),
            T.StructField("order_sum", MONEY),
            T.StructField("tips", MONEY),
        ]
    ),
    "client": T.StructType(
        [
            T.StructField("client_id", T.LongType()),
            T.StructField("bonus_balance", MONEY),
            T.StructField("category_id", T.IntegerType()),
        ]
    ),
    "dish": T.StructType(
        [
            T.StructField("dish_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("price", MONEY),
        ]
    ),
    "category": T.StructType(
        [
            T.StructField("category_id", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("percent", MONEY),
            T.StructField("min_payment", MONEY),
        ]
    ),
}
KEYS = {"payment": "payment_id", "client": "client_id", "dish": "dish_id", "category": "category_id"}

# Images are jsonb text: ISO timestamps with a T and up to six fraction digits.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "mode": "PERMISSIVE"}


def since(log: DataFrame, table: str, watermark) -> DataFrame:
    """Log rows of ``table`` strictly after ``watermark`` (full precision); filters reach the scan."""
    rows = log.where(F.col("table_name") == F.lit(table))
    if watermark is not None:
        rows = rows.where(F.col("time") > F.lit(watermark).cast(T.TimestampNTZType()))
    return rows


def decode_image(values: Column, schema: T.StructType) -> Column:
    return F.from_json(values, schema, JSON_OPTIONS)


def decode(log: DataFrame, table: str) -> DataFrame:
    """One typed row per log row of ``table``: ``log_id``, ``time``, then the image's fields."""
    schema = IMAGE_SCHEMAS[table]
    rows = log.where(F.col("table_name") == F.lit(table))
    img = decode_image(F.col("values"), schema)
    return rows.select(
        F.col("id").alias("log_id"), "time", *[img.getField(f.name).alias(f.name) for f in schema.fields]
    )


def latest_versions(versions: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the columns of the version that is largest in ``order``.

    ``max_by`` aggregates partially before the shuffle, so a key with very
    many versions does not land whole in one task.
    """
    pick = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return versions.groupBy(key).agg(pick.alias("_v")).select(key, *[F.col("_v").getField(c).alias(c) for c in columns])


def current_state(log: DataFrame, table: str) -> DataFrame:
    """Current row per key replayed from the log: latest time wins, then larger id.

    Adds ``last_change`` (that version's time) and ``versions`` (log rows of the
    key, no-op repeats included).
    """
    key = KEYS[table]
    rows = decode(log, table).where(F.col(key).isNotNull())
    cols = [f.name for f in IMAGE_SCHEMAS[table].fields if f.name != key]
    pick = F.max_by(F.struct(*[F.col(c) for c in cols], F.col("time")), F.struct("time", "log_id"))
    agg = rows.groupBy(key).agg(pick.alias("_v"), F.count(F.lit(1)).alias("versions"))
    return agg.select(key, *[F.col("_v").getField(c).alias(c) for c in cols], F.col("_v.time").alias("last_change"), "versions")


def upsert(snapshot: DataFrame, changes: DataFrame, key: str, deleted: DataFrame | None = None) -> DataFrame:
    """Merge decoded ``changes`` (with ``time`` and ``log_id``) into ``snapshot``.

    Per key, the change with the latest time (then larger log id) replaces the
    snapshot row; keys without changes keep their row. Changes with a NULL key
    are ignored. Keys in ``deleted`` (``row_key``, ``last_change``) go, unless
    changed after ``last_change``. Only the changes are ranked, not the snapshot.
    """
    cols = snapshot.columns
    delta = changes.where(F.col(key).isNotNull())
    if deleted is not None:
        gone = deleted.select(F.col("row_key").alias(key), "last_change")
        snapshot = snapshot.join(gone, key, "left_anti")
        delta = delta.join(gone, (delta[key] == gone[key]) & (delta["time"] <= gone["last_change"]), "left_anti")
    latest = latest_versions(delta, key, ["time", "log_id"], [c for c in cols if c != key]).select(*cols)
    return snapshot.select(*cols).join(latest.select(key), key, "left_anti").select(*cols).unionByName(latest)


def compare_with_log(source: DataFrame, log: DataFrame, table: str) -> DataFrame:
    """Keys on which ``source`` and the state replayed from its log disagree, and how.

    ``finding`` is ``deleted`` (only logged), ``unlogged`` (only in the source)
    or ``different``; NULL equals NULL.
    """
    key = KEYS[table]
    columns = [f.name for f in IMAGE_SCHEMAS[table].fields if f.name != key]
    stored = source.select(F.col(key).alias("row_key"), F.struct(*columns).alias("stored"))
    logged = current_state(log, table).select(F.col(key).alias("row_key"), F.struct(*columns).alias("logged"), "last_change")
    same = F.lit(True)
    for c in columns:
        same &= F.col("stored")[c].eqNullSafe(F.col("logged")[c])
    finding = F.when(F.col("stored").isNull(), "deleted").when(F.col("logged").isNull(), "unlogged").when(~same, "different")
    return stored.join(logged, "row_key", "full").select(
        F.lit(table).alias("table_name"), "row_key", finding.alias("finding"), "last_change").where("finding IS NOT NULL")


def capture(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Change records from two snapshots: rows of ``new`` that are new or differ from ``old``.

    ``change_kind`` is ``insert`` or ``update``; NULL equals NULL. Rows only in
    ``old`` give nothing, as deletes are not captured.
    """
    cols = new.columns
    prev = old.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    joined = new.join(prev, F.col(key) == F.col(f"_old_{key}"), "left")
    differs = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        differs = d if differs is None else differs | d
    kind = F.when(F.col(f"_old_{key}").isNull(), F.lit("insert")).when(differs, F.lit("update"))
    return joined.select(*cols, kind.alias("change_kind")).where(F.col("change_kind").isNotNull())


def to_log_images(changes: DataFrame, table: str) -> DataFrame:
    """Change records as log rows would carry them: ``table_name`` and a JSON image with NULL fields kept."""
    cols = [f.name for f in IMAGE_SCHEMAS[table].fields]
    image = F.to_json(
        F.struct(*[F.col(c) for c in cols]),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    return changes.select(F.lit(table).alias("table_name"), image.alias("values"))


def history(log: DataFrame, deletes: DataFrame) -> DataFrame:
    """What each logged row held and when: ``table_name, row_key, valid_from, valid_to, deleted, content``.

    Of the entries of a row at one time one counts: a delete, else the version
    with the largest id. A version equal to the one in force changes nothing,
    nor does deleting an absent row; a version after a delete creates the row
    again. ``valid_to`` is NULL for the rows still there.
    """
    def entries(df: DataFrame, deleted: bool) -> DataFrame:
        key = F.coalesce(*[F.when(F.col("table_name") == t, F.get_json_object("values", f"$.{k}").try_cast("long")) for t, k in KEYS.items()])
        content = F.lit(None).cast("string") if deleted else F.col("values")
        return df.select("table_name", key.alias("row_key"), "time", F.struct(F.lit(deleted).alias("deleted"), "id", content.alias("content")).alias("e"))

    of_row = Window.partitionBy("table_name", "row_key").orderBy("time")
    effective = entries(log, False).unionByName(entries(deletes, True)).where("row_key is not null").groupBy(
        "table_name", "row_key", "time").agg(F.max("e").alias("e")).select("table_name", "row_key", "time", "e.content")
    changed = effective.withColumn("before", F.lag("content").over(of_row)).where(~F.col("content").eqNullSafe(F.col("before")))
    ended = changed.withColumn("valid_to", F.lead("time").over(of_row)).withColumn("next", F.lead("content").over(of_row))
    return ended.where("content is not null").select(
        "table_name", "row_key", F.col("time").alias("valid_from"), "valid_to",
        (F.col("valid_to").isNotNull() & F.col("next").isNull()).alias("deleted"), "content")
