"""Relational change-log jobs: reading after a watermark, decoding, replay and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.plans import defaults
from tessera.sources import sinks
from tessera.sources.tables import read_table


def change_log_since_watermark(spark: SparkSession, folder: str, table: str = "payment",
                               watermark=defaults.LOG_WATERMARK) -> DataFrame:
    """Log rows of one source table strictly after the watermark, all four columns unchanged."""
    return changes.since(read_table(spark, folder, "change_log"), table, watermark)


def decode_payment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged payment image decoded by key name into typed columns, with log id and time."""
    return changes.decode(read_table(spark, folder, "change_log"), "payment")


def decode_client_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged client image decoded by key name into typed columns, with log id and time."""
    return changes.decode(read_table(spark, folder, "change_log"), "client")


def decode_dish_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged dish image decoded by key name into typed columns, with log id and time."""
    return changes.decode(read_table(spark, folder, "change_log"), "dish")


def decode_category_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged category image decoded by key name into typed columns, with log id and time."""
    return changes.decode(read_table(spark, folder, "change_log"), "category")


def current_client_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of each client replayed from its logged versions, with their count."""
    return changes.current_state(read_table(spark, folder, "change_log"), "client")


def relational_history_with_deletes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """What every row of the four logged tables held, from when until when, deletes included.

    Under ``target``, ``current/<table>`` holds the rows still there, typed.
    """
    root = target or sinks.new_run_dir(spark, "history")
    sinks.overwrite(changes.history(read_table(spark, folder, "change_log"), read_table(spark, folder, "delete_log")), f"{root}/history")
    history = spark.read.parquet(f"{root}/history")

    def write_current(table: str) -> None:
        rows = history.where((F.col("table_name") == table) & F.col("valid_to").isNull())
        image = changes.decode_image(F.col("content"), changes.IMAGE_SCHEMAS[table])
        sinks.overwrite(rows.select(image.alias("row")).select("row.*"), f"{root}/current/{table}")

    sinks.run_concurrently((lambda t=table: write_current(t)) for table in changes.IMAGE_SCHEMAS)
    return history


def upsert_payment_changes(spark: SparkSession, folder: str, watermark=defaults.LOG_WATERMARK,
                           target: str | None = None) -> DataFrame:
    """Payment snapshot with logged changes after the watermark merged in, latest version winning.

    The merged table is written to a new version directory and the table
    pointer then switched to it.
    """
    log = read_table(spark, folder, "change_log")
    pending = changes.decode(changes.since(log, "payment", watermark), "payment")
    merged = changes.upsert(read_table(spark, folder, "payment"), pending, "payment_id")
    target = target or sinks.new_run_dir(spark, "payment_snapshot")
    sinks.write_version(spark, merged, target)
    return sinks.read_version(spark, target)


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the input tables (registered as views under their names)
# stating what the jobs above return with their default parameters.

CHANGE_LOG_SINCE_WATERMARK_SQL = """
    SELECT id, table_name, time, "values" FROM change_log
    WHERE table_name = 'payment' AND time > TIMESTAMP '2024-01-15 00:00:00'"""


def _field(name: str, sql_type: str) -> str:
    return f"""try_cast(json_extract_string("values", '$.{name}') AS {sql_type}) AS {name}"""


_IMAGES = {
    "payment": [("payment_id", "BIGINT"), ("client_id", "BIGINT"), ("dish_id", "BIGINT"), ("dish_amount", "INTEGER"),
                ("order_id", "BIGINT"), ("order_time", "TIMESTAMP"), ("order_sum", "DECIMAL(10,2)"), ("tips", "DECIMAL(10,2)")],
    "client": [("client_id", "BIGINT"), ("bonus_balance", "DECIMAL(10,2)"), ("category_id", "INTEGER")],
    "dish": [("dish_id", "BIGINT"), ("name", "VARCHAR"), ("price", "DECIMAL(10,2)")],
    "category": [("category_id", "INTEGER"), ("name", "VARCHAR"), ("percent", "DECIMAL(10,2)"), ("min_payment", "DECIMAL(10,2)")],
}


def _decode_sql(table: str) -> str:
    fields = ", ".join(_field(n, t) for n, t in _IMAGES[table])
    return f"SELECT id AS log_id, time, {fields} FROM change_log WHERE table_name = '{table}'"


DECODE_PAYMENT_CHANGES_SQL = _decode_sql("payment")
DECODE_CLIENT_CHANGES_SQL = _decode_sql("client")
DECODE_DISH_CHANGES_SQL = _decode_sql("dish")
DECODE_CATEGORY_CHANGES_SQL = _decode_sql("category")

CURRENT_CLIENT_STATE_SQL = f"""
    SELECT client_id, arg_max(bonus_balance, (time, log_id)) AS bonus_balance,
      arg_max(category_id, (time, log_id)) AS category_id, max(time) AS last_change, count(*) AS versions
    FROM ({DECODE_CLIENT_CHANGES_SQL}) WHERE client_id IS NOT NULL GROUP BY client_id"""

UPSERT_PAYMENT_CHANGES_SQL = f"""
    WITH c AS (SELECT * FROM ({DECODE_PAYMENT_CHANGES_SQL})
               WHERE time > TIMESTAMP '2024-01-15 00:00:00' AND payment_id IS NOT NULL),
    latest AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY time DESC, log_id DESC) AS r FROM c) WHERE r = 1)
    SELECT payment_id, client_id, dish_id, dish_amount, order_id, order_time, order_sum, tips FROM latest
    UNION ALL
    SELECT payment_id, client_id, dish_id, dish_amount, order_id, order_time, order_sum, tips FROM payment
    WHERE payment_id NOT IN (SELECT payment_id FROM c)"""

RELATIONAL_HISTORY_WITH_DELETES_SQL = """
    WITH entry AS (
      SELECT table_name, time, false AS gone, id, values AS content,
        TRY_CAST(json_extract_string(values, '$.' || table_name || '_id') AS BIGINT) AS row_key FROM change_log
      UNION ALL
      SELECT table_name, time, true, id, NULL, TRY_CAST(json_extract_string(values, '$.' || table_name || '_id') AS BIGINT) FROM delete_log),
    effective AS (
      SELECT * FROM entry WHERE row_key IS NOT NULL AND table_name IN ('category', 'client', 'dish', 'payment')
      QUALIFY row_number() OVER (PARTITION BY table_name, row_key, time ORDER BY gone DESC, id DESC) = 1),
    changed AS (
      SELECT * FROM effective
      QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY table_name, row_key ORDER BY time)),
    ended AS (
      SELECT *, lead(time) OVER w AS valid_to, coalesce(lead(gone) OVER w, false) AS deleted
      FROM changed WINDOW w AS (PARTITION BY table_name, row_key ORDER BY time))
    SELECT table_name, row_key, time AS valid_from, valid_to, deleted, content FROM ended WHERE NOT gone"""
