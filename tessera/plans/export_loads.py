"""Load of file and web sources in the formats they are delivered in."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import bdate
from tessera.operators import documents
from tessera.operators.staging import stamp_audit
from tessera.plans.warehouse import Warehouse
from tessera.sources import sinks
from tessera.sources.tables import read_csv_text

_ID, _DATE = "struct<`$oid`: string>", "struct<`$date`: struct<`$numberLong`: string>>"
CORRUPT = "_corrupt_record"

# Fields of the JSON sources. They are declared, as inferred types depend on the rows at hand.
DOCUMENTS = {
    "restaurant_docs": f"_id {_ID}, name string, phone string, email string, founding_day string, "
                       f"menu array<struct<_id: {_ID}, name: string, price: bigint, dish_category: string>>, update_time {_DATE}",
    "customer_docs": f"_id {_ID}, name string, phone string, birthday string, email string, login string, address string, update_time {_DATE}",
    "order_docs": f"_id {_ID}, restaurant struct<id: {_ID}>, order_date {_DATE}, client struct<id: {_ID}>, "
                  f"ordered_dish array<struct<id: {_ID}, name: string, price: bigint, quantity: bigint>>, "
                  "payed_by_bonuses bigint, cost bigint, payment bigint, bonus_for_visit bigint, "
                  f"statuses array<struct<status: string, time: string, order_date: string>>, final_status string, update_time {_DATE}",
}
RESPONSES = {
    "courier": "_id string, name string",
    "delivery": "order_id string, order_date_created string, delivery_id string, deliveryman_id string, "
                "delivery_address string, delivery_time string, rating int, tips int",
}
TABLES = ("people", "chat_groups", "chats")

# Key and descriptive text of each source's records.
CONTENT = {
    "restaurant_docs": ("_id.$oid", "name"), "customer_docs": ("_id.$oid", "name"), "order_docs": ("_id.$oid", "final_status"),
    "courier": ("_id", "name"), "delivery": ("delivery_id", "delivery_address"),
    "people": ("id", "name"), "chat_groups": ("id", "group_name"), "chats": ("msg_id", "text_message"),
}


def read_array(spark: SparkSession, path: str, fields: str) -> DataFrame:
    """Records of a JSON array, and in ``_corrupt_record`` the text of those that cannot be read.

    An array whose lines hold whole records is read in parts, by many tasks; it
    may go on from one part file to the next. Any other layout is read whole.
    """
    lines = spark.read.text(path).select(F.btrim("value", F.lit(" \t,[]")).alias("line")).where("line <> ''")
    if not lines.where(~(F.col("line").startswith("{") & F.col("line").endswith("}"))).isEmpty():
        return spark.read.schema(f"{fields}, {CORRUPT} string").json(path, multiLine=True, columnNameOfCorruptRecord=CORRUPT)
    texts = F.from_json(F.concat(F.lit("["), "line", F.lit("]")), "array<string>")
    records = lines.select("line", F.explode_outer(texts).alias("text")).select(F.coalesce("text", "line").alias("text"))
    return records.select(F.from_json("text", f"{fields}, {CORRUPT} string", {"columnNameOfCorruptRecord": CORRUPT}).alias("r")).select("r.*")


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All fields of a source, and in ``_corrupt_record`` the text of records that cannot be read."""
    path = f"{folder.rstrip('/')}/{name}"
    if name in TABLES:
        return read_csv_text(spark, path, CORRUPT)
    if name in RESPONSES:
        return read_array(spark, path, RESPONSES[name])
    return spark.read.schema(f"{DOCUMENTS[name]}, {CORRUPT} string").json(path, columnNameOfCorruptRecord=CORRUPT)


def load_collections(spark: SparkSession, paths: dict[str, str], load_ts: dt.datetime, target: str | None = None) -> DataFrame:
    """Stage collections of JSON documents, a document per line, whose fields nobody declared.

    All fields are found in the documents. Each collection gets a parent table,
    ``mongo_<collection>``, and each of its array fields a child table,
    ``mongo_<collection>_<field>``. Returns every array element: ``collection,
    field, parent_id, pos`` and ``element``, its values as ``key=value`` in order of the keys.
    """
    wh = Warehouse(spark, target or sinks.new_run_dir(spark, "collections"))
    docs = {name: spark.read.json(path, primitivesAsString=True) for name, path in paths.items()}
    tables = {f"mongo_{name}": documents.flatten_found(df) for name, df in docs.items()}
    children = {f"mongo_{name}_{field}": (name, field) for name, df in docs.items() for field in documents.array_fields(df)}
    tables |= {table: documents.found_children(docs[name], field) for table, (name, field) in children.items()}
    sinks.run_concurrently(
        (lambda df=df, table=table: sinks.overwrite_batches(stamp_audit(df, load_ts), wh.path("staging", table))) for table, df in tables.items())
    pairs = F.array_sort(F.map_entries("element"))
    text = F.array_join(F.transform(pairs, lambda e: F.concat(e["key"], F.lit("="), e["value"])), "; ")
    none = spark.createDataFrame([], "collection string, field string, parent_id string, pos int, element string")
    return reduce(DataFrame.unionByName, [none] + [
        wh.read("staging", table).select(F.lit(name).alias("collection"), F.lit(field).alias("field"), "parent_id", "pos", text.alias("element"))
        for table, (name, field) in children.items()])


def load_exports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stage every source below ``folder``; return key, text and update time of each distinct record.

    Collections are Extended JSON with a document per line, web resources JSON
    arrays, tables CSV with a header. Staging tables are switched only after all
    sources were read; unreadable records go to ``quarantine_<source>``.
    """
    wh = Warehouse(spark, target or sinks.new_run_dir(spark, "exports"))
    sources = {name: read_export(spark, folder, name) for name in CONTENT}
    written = sinks.run_concurrently((lambda n=n: wh.write_version(sources[n], "staging", f"read_{n}", switch=False)) for n in sources)
    read = {n: spark.read.parquet(path) for n, path in zip(sources, written, strict=True)}
    parts = {f"quarantine_{n}": df.where(F.col(CORRUPT).isNotNull()) for n, df in read.items()}
    parts |= {n: df.where(F.col(CORRUPT).isNull()).drop(CORRUPT) for n, df in read.items()}
    versions = sinks.run_concurrently((lambda n=n: wh.write_version(parts[n], "staging", n, switch=False)) for n in parts)
    for name, version in zip(parts, versions, strict=True):
        wh.switch_version("staging", name, version)

    def records(name: str) -> DataFrame:
        key, text = CONTENT[name]
        time = bdate("update_time") if name in DOCUMENTS else F.lit(None).cast(T.TimestampNTZType())
        return wh.read_version("staging", name).select(
            F.lit(name).alias("source"), F.col(key).alias("record_key"), F.col(text).alias("content"), time.alias("update_time"))

    return reduce(DataFrame.unionByName, map(records, CONTENT)).distinct()


# ---------------------------------------------------------------- SQL statement of the result
# DuckDB SQL over the tables that the exports were written from.

SOURCE_EXPORTS_LOAD_SQL = " UNION ".join(
    f"""SELECT '{name}' AS source, {key.replace("$oid", '"$oid"')}::VARCHAR AS record_key, {text} AS content,
          {'''TIMESTAMP '1970-01-01' + to_milliseconds(update_time."$date"."$numberLong"::BIGINT)''' if name in DOCUMENTS else 'NULL::TIMESTAMP'} AS update_time
        FROM {name}""" for name, (key, text) in CONTENT.items())
