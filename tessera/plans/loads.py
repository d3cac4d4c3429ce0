"""Staging, star and full loads of the delivery warehouse, and the messenger vault load."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import batches, documents, messenger, vault, watermarks
from tessera.operators.marts import age_group_mart
from tessera.operators.staging import stamp_audit
from tessera.plans import defaults
from tessera.plans.incremental import full_document_mark
from tessera.plans.warehouse import COLLECTIONS, Warehouse, build_mart, build_star, stage_documents, stage_log, stage_relational, stage_rest, staged_log_versions
from tessera.sources import sinks
from tessera.sources.tables import read_table

RELATIONAL = ["payment", "dish"]


def _warehouse(spark: SparkSession, target: str | None, name: str) -> Warehouse:
    return Warehouse(spark, target or sinks.new_run_dir(spark, name))


def _collections(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, table) for name, table in COLLECTIONS.items()}


def relational_snapshot_staging(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS,
                                target: str | None = None) -> DataFrame:
    """Stage payment and dish whole as text; store the change log's high-water mark."""
    wh = _warehouse(spark, target, "relational_staging")
    stage_relational(wh, {t: read_table(spark, folder, t) for t in RELATIONAL}, load_ts)
    wh.watermarks.set(watermarks.LOG_SOURCE, watermarks.log_watermark(read_table(spark, folder, "change_log")))
    return wh.read("staging", "pg_payment")


def document_full_staging(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS,
                          target: str | None = None) -> DataFrame:
    """Stage the three collections flat with their child tables; store the document mark (seconds)."""
    wh = _warehouse(spark, target, "document_staging")
    collections = _collections(spark, folder)
    stage_documents(wh, collections, load_ts)
    wh.watermarks.set(watermarks.DOCUMENT_SOURCE, watermarks.document_watermark(*collections.values()))
    wh.finish_load("documents", load_ts)
    return wh.read("staging", "mongo_orders")


def document_delta_staging(spark: SparkSession, folder: str, target: str, load_ts=None, watermark=None) -> DataFrame:
    """Append documents changed after the mark stored in ``target`` (cut to seconds) and advance it.

    ``watermark`` overrides the stored mark; without either the job fails. The
    load time is now unless given, and must not be one of an earlier load.
    Returns the staged orders of this batch.
    """
    wh, load_ts = Warehouse(spark, target), load_ts or dt.datetime.now()
    watermark = watermark or wh.watermarks.get(watermarks.DOCUMENT_SOURCE)
    if watermark is None:
        raise ValueError("no document watermark is stored; run a full load first")
    wh.start_load("documents", load_ts)
    changed = {n: documents.changed_since(df, watermark) for n, df in _collections(spark, folder).items()}
    mark = watermarks.loaded_document_watermark(*changed.values()).first()["watermark"]
    next_second = F.lit(mark and mark + dt.timedelta(seconds=1)).cast("timestamp_ntz")
    changed = {n: df.where(documents.bdate("update_time") < next_second) for n, df in changed.items()}
    stage_documents(wh, changed, load_ts, replace=False)
    wh.watermarks.set(watermarks.DOCUMENT_SOURCE, mark)
    wh.finish_load("documents", load_ts)
    return wh.staged_batch("mongo_orders", stamp_audit(documents.flatten_documents(changed["orders"]), load_ts), load_ts)


def change_log_delta_staging(spark: SparkSession, folder: str, target: str, load_ts=None, watermark=None) -> DataFrame:
    """Decode log rows after the mark stored in ``target`` into each table's staging and advance it.

    ``watermark`` and ``load_ts`` are as for the documents. Returns the staged
    payment versions of this batch.
    """
    wh, load_ts = Warehouse(spark, target), load_ts or dt.datetime.now()
    watermark = watermark or wh.watermarks.get(watermarks.LOG_SOURCE)
    if watermark is None:
        raise ValueError("no log watermark is stored; run a full load first")
    wh.start_load("log", load_ts)
    log = read_table(spark, folder, "change_log")
    since = log.where(F.col("time") > F.lit(watermark).cast("timestamp_ntz"))
    mark = watermarks.log_watermark(since).first()["watermark"]
    stage_log(wh, since.where(F.col("time") <= F.lit(mark).cast("timestamp_ntz")), load_ts)
    wh.watermarks.set(watermarks.LOG_SOURCE, mark)
    wh.finish_load("log", load_ts)
    return wh.staged_batch("pg_payment_log", staged_log_versions(log, "payment", load_ts), load_ts).select(
        "payment_id", "client_id", "dish_id", "dish_amount", "order_id",
        F.col("order_time").cast("timestamp_ntz").alias("order_time"),
        "order_sum", "tips", F.col("log_id").cast("long").alias("log_id"), "inserted_at", "flag",
    )


def rest_full_refresh(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS,
                      target: str | None = None) -> DataFrame:
    """Replace the delivery and courier staging tables; returns staged delivery."""
    wh = _warehouse(spark, target, "rest_staging")
    stage_rest(wh, read_table(spark, folder, "delivery"), read_table(spark, folder, "courier"), load_ts)
    return wh.read_version("staging", "api_delivery")


def store_watermarks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store one mark per source: the log's latest time and the documents' latest update (seconds)."""
    wh = _warehouse(spark, target, "watermarks")
    wh.watermarks.set(watermarks.LOG_SOURCE, watermarks.log_watermark(read_table(spark, folder, "change_log")))
    wh.watermarks.set(
        watermarks.DOCUMENT_SOURCE, watermarks.loaded_document_watermark(*_collections(spark, folder).values())
    )
    sources = spark.createDataFrame([(watermarks.LOG_SOURCE,), (watermarks.DOCUMENT_SOURCE,)], "source string")
    return sources.join(wh.watermarks.current(), "source", "left")


def _stage_all(spark: SparkSession, folder: str, wh: Warehouse, load_ts) -> None:
    """Stage every source whole; all are opened first, so an unreadable one fails before any write."""
    delivery, courier = read_table(spark, folder, "delivery"), read_table(spark, folder, "courier")
    relational, collections = {t: read_table(spark, folder, t) for t in RELATIONAL}, _collections(spark, folder)
    stage_rest(wh, delivery, courier, load_ts)
    stage_relational(wh, relational, load_ts)
    stage_documents(wh, collections, load_ts)


def star_full_build(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS, target: str | None = None) -> DataFrame:
    """Stage the sources, build the whole star and return the fact table."""
    wh = _warehouse(spark, target, "star")
    _stage_all(spark, folder, wh, load_ts)
    build_star(wh)
    return wh.read("dds", "fact_table")


def warehouse_full_load(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS, year: int = defaults.REPORT_YEAR,
                        month: int = defaults.REPORT_MONTH, target: str | None = None) -> DataFrame:
    """Full load: every source to staging, the star, both marks (full precision) and the income mart."""
    wh = _warehouse(spark, target, "warehouse")
    # Marks are taken before staging: a row written meanwhile is loaded again by the next run rather than skipped.
    log_mark = watermarks.log_watermark(read_table(spark, folder, "change_log")).first()["watermark"]
    document_mark = full_document_mark(_collections(spark, folder).values())
    _stage_all(spark, folder, wh, load_ts)
    build_star(wh)
    mart = build_mart(wh, year, month)
    wh.watermarks.set(watermarks.LOG_SOURCE, log_mark)
    wh.watermarks.set(watermarks.DOCUMENT_SOURCE, document_mark)
    wh.finish_load("changes", load_ts)
    return mart


def latest_pending_batch(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS, target: str | None = None) -> DataFrame:
    """Stage delivery records as a batch and return the unprocessed rows of the newest batch."""
    wh = _warehouse(spark, target, "pending")
    stage_rest(wh, read_table(spark, folder, "delivery"), read_table(spark, folder, "courier"), load_ts)
    return batches.latest_batch(wh.staged("api_delivery"))


def mark_batches_processed(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS, target: str | None = None) -> DataFrame:
    """Stage deliveries and orders, build the star, and return each staged table's flag counts."""
    wh = _warehouse(spark, target, "processed")
    stage_rest(wh, read_table(spark, folder, "delivery"), read_table(spark, folder, "courier"), load_ts)
    stage_documents(wh, _collections(spark, folder), load_ts)
    build_star(wh)
    out = None
    for table in ("api_delivery", "mongo_orders"):
        rows = wh.staged(table).groupBy("inserted_at", "flag").agg(F.count(F.lit(1)).alias("row_count"))
        rows = rows.select(F.lit(table).alias("table_name"), "inserted_at", "flag", "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------------------ messenger


def csv_staging_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed staging of the three messenger exports with quarantines; returns typed chats."""
    root = target or sinks.new_run_dir(spark, "csv_staging")
    writes = []
    for name, conform in (
        ("people", messenger.conform_people),
        ("chat_groups", messenger.conform_chat_groups),
        ("chats", messenger.conform_chats),
    ):
        typed, bad = conform(read_table(spark, folder, name))
        writes.append(lambda df=typed, n=name: sinks.overwrite(df, f"{root}/stg/{n}"))
        writes.append(lambda df=bad, n=name: sinks.overwrite(df, f"{root}/quarantine/{n}"))
    sinks.run_concurrently(writes)
    return spark.read.parquet(f"{root}/stg/chats")


# Vault tables by the name of the job that defines each.
VAULT_TABLES = {
    "hub_people": "h_people", "hub_groups": "h_groups", "hub_messages": "h_chats",
    "sat_person": "s_person_info", "sat_group": "s_group_info", "sat_message": "s_chat_info",
    "link_group_message": "L_groups", "link_group_owner": "L_chat_owners", "link_person_message": "L_person_chat",
}


def _vault_rows(spark: SparkSession, folder: str, load_ts, root: str) -> dict[str, DataFrame]:
    """Rows of the nine vault tables that a delivery of the three files defines, by way of typed staging."""
    csv_staging_load(spark, folder, target=root)
    staged = {name: spark.read.parquet(f"{root}/stg/{name}") for name in ("people", "chat_groups", "chats")}
    source = {"hub_people": "people", "sat_person": "people", "hub_groups": "chat_groups", "sat_group": "chat_groups", "link_group_owner": "chat_groups"}
    return {table: getattr(vault, job)(staged[source.get(job, "chats")], load_ts) for job, table in VAULT_TABLES.items()}


def messenger_vault_load(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS, as_of=defaults.AS_OF,
                         target: str | None = None) -> DataFrame:
    """CSV exports to typed staging, the nine vault tables, and the age mart (returned)."""
    root = target or sinks.new_run_dir(spark, "vault")
    tables = _vault_rows(spark, folder, load_ts, root)
    sinks.run_concurrently((lambda df=df, n=name: sinks.overwrite_batches(df, f"{root}/dds/{n}", "load_date")) for name, df in tables.items())
    dds = {name: spark.read.parquet(f"{root}/dds/{name}") for name in tables}
    mart = vault_age_mart(dds, as_of)
    sinks.overwrite(mart, f"{root}/cdm/user_age_groups")
    return spark.read.parquet(f"{root}/cdm/user_age_groups").orderBy("age_group")


def messenger_vault_delivery(spark: SparkSession, folder: str, target: str, load_ts) -> DataFrame:
    """Add a later delivery of the messenger files to the vault under ``target``; rows already there stay as they are.

    A hub takes keys it does not hold, a satellite or link rows that differ
    from all it holds. What is new goes into one partition per load, which a
    repeated load replaces. Returns ``table_name, row_count, new_rows``.
    """
    batch = load_ts.strftime("%Y%m%dT%H%M%S%f")
    tables = _vault_rows(spark, folder, load_ts, target)

    def add(job: str, table: str) -> None:
        rows, path = tables[table], f"{target}/dds/{table}"
        content = rows.columns[1:-2] if not job.startswith("hub") else []
        marked = lambda df: df.withColumn("_mark", F.xxhash64(F.lit(0), *content))
        held = marked(spark.read.parquet(path).where(F.col(sinks.BATCH_PARTITION) != batch)).select(rows.columns[0], "_mark")
        sinks.append_batch(marked(rows).join(held, [rows.columns[0], "_mark"], "left_anti").select(*rows.columns), path, "load_date")

    sinks.run_concurrently((lambda j=job, t=table: add(j, t)) for job, table in VAULT_TABLES.items())
    counts = [spark.read.parquet(f"{target}/dds/{table}").agg(
        F.lit(job).alias("table_name"), F.count("*").alias("row_count"), F.count_if(F.col(sinks.BATCH_PARTITION) == batch).alias("new_rows"))
        for job, table in VAULT_TABLES.items()]
    return reduce(DataFrame.unionByName, counts)


def messages_from_vault(spark: SparkSession, folder: str, load_ts=defaults.LOAD_TS, target: str | None = None) -> DataFrame:
    """Readable archive of every message: author, recipient, group and group owner by name, from the vault tables alone."""
    root = target or sinks.new_run_dir(spark, "archive")
    messenger_vault_load(spark, folder, load_ts, target=root)
    return vault.message_archive({job: spark.read.parquet(f"{root}/dds/{table}") for job, table in VAULT_TABLES.items()})


def vault_age_mart(dds: dict[str, DataFrame], as_of, k: int = 5) -> DataFrame:
    """The age mart over vault tables: busiest groups by linked messages, their senders, their ages."""
    counts = dds["L_groups"].groupBy("hk_group_id").agg(F.countDistinct("hk_msg_id").alias("message_count"))
    top = counts.orderBy(F.desc("message_count"), F.asc("hk_group_id")).limit(k).select("hk_group_id")
    messages = dds["L_groups"].join(F.broadcast(top), "hk_group_id", "left_semi").select("hk_msg_id")
    authors = dds["L_person_chat"].join(messages, "hk_msg_id", "left_semi").select(F.col("hk_person_id").alias("person_id")).distinct()
    people = dds["s_person_info"].select(F.col("hk_person_id").alias("id"), "date_of_birthday")
    return age_group_mart(authors, people, as_of)


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the input tables (registered as views under their names)
# stating what the jobs above return with their default parameters.

MESSAGES_FROM_VAULT_SQL = """
    WITH m AS (SELECT DISTINCT msg_id, msg_time, msg_from, msg_to, msg_group_id, text_message FROM chats)
    SELECT m.msg_id, TRY_CAST(left(m.msg_time, 26) AS TIMESTAMP) AS msg_time, m.msg_from AS author_id, a.name AS author_name,
      m.msg_to AS recipient_id, r.name AS recipient_name, g.id AS group_id, g.group_name AS group_title, o.name AS owner_name,
      m.text_message AS text
    FROM m LEFT JOIN people a ON a.id = m.msg_from LEFT JOIN people r ON r.id = m.msg_to
    LEFT JOIN chat_groups g ON g.id = m.msg_group_id LEFT JOIN people o ON o.id = g.owner_id"""

RELATIONAL_SNAPSHOT_STAGING_SQL = """
    SELECT payment_id::VARCHAR AS payment_id, client_id::VARCHAR AS client_id, dish_id::VARCHAR AS dish_id,
      dish_amount::VARCHAR AS dish_amount, order_id::VARCHAR AS order_id, order_time, order_sum::VARCHAR AS order_sum,
      tips::VARCHAR AS tips, TIMESTAMP '2025-01-01 00:00:00' AS inserted_at, false AS flag
    FROM payment"""

CHANGE_LOG_STREAM_STAGING_SQL = "SELECT id AS log_id, table_name, time FROM change_log"
