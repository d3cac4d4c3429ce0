"""Enforcement of the constraints that the delivery star and the income mart declare."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import star
from tessera.operators.quality import broken_rules
from tessera.plans import delivery_jobs as jobs
from tessera.sources import sinks

MONEY_COLUMNS = ("orders_total_cost", "company_commission", "deliveryman_order_income", "tips")
# The mart declares money with eight digits before the point and ratings with one.
MONEY_BELOW = 100_000_000
RATING_BELOW = 10

KEYS = {
    "dim_clients": "client_id", "dim_restaurants": "restaurant_id", "dim_orders": "order_id", "dim_delivery": "delivery_id",
    "dim_deliveryman": "id", "dim_time": "time_mark", "fact_deliveries": "delivery_id",
}
OPTIONAL = {"dim_delivery": ("rating", "tips"), "fact_deliveries": ("valid_from", "valid_to")}


def _ranges(table: str) -> dict[str, tuple[str, Column]]:
    return {"year": ("range", F.col("year") <= star.LEAST_YEAR)} if table == "dim_time" else {}


def _row_key(table: str) -> Column:
    if table == "dim_time":
        return F.date_format("time_mark", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if table == "courier_income_all_months":
        return F.format_string("%s/%04d-%02d", "deliveryman_id", F.col("year").cast("int"), F.col("month").cast("int"))
    return F.col(KEYS[table]).cast("string")


def enforce_declared_constraints(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every value of the star and the mart that breaks a constraint.

    Under ``target``, ``accepted/<table>`` holds the rows that break none and
    ``quarantine/<table>`` the others, with their broken columns and rules.
    Each table is judged alone, so a rejected dimension row keeps its facts.
    """
    root = target or sinks.new_run_dir(spark, "constraints")
    too_large = {c: ("precision", F.abs(c) >= MONEY_BELOW) for c in MONEY_COLUMNS} | {"rating": ("precision", F.abs("rating") >= RATING_BELOW)}
    tables = star_tables(spark, folder) | {"courier_income_all_months": jobs.courier_income_all_months(spark, folder)}
    rules = {"dim_time": _ranges("dim_time"), "courier_income_all_months": too_large}

    def split(table: str) -> DataFrame:
        sinks.overwrite(broken_rules(tables[table], OPTIONAL.get(table, ()), rules.get(table)), f"{root}/checked/{table}")
        checked = spark.read.parquet(f"{root}/checked/{table}")
        sinks.overwrite(checked.where(F.size("broken") == 0).drop("broken"), f"{root}/accepted/{table}")
        sinks.overwrite(checked.where(F.size("broken") > 0), f"{root}/quarantine/{table}")
        return spark.read.parquet(f"{root}/quarantine/{table}").select(
            F.lit(table).alias("table_name"), _row_key(table).alias("row_key"), F.explode("broken").alias("b")).select("table_name", "row_key", "b.*")

    return reduce(DataFrame.unionByName, sinks.run_concurrently((lambda t=t: split(t)) for t in tables))


def star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Rows of the seven star tables, the time dimension before its range check."""
    made = {name: getattr(jobs, name)(spark, folder) for name in KEYS if name != "dim_time"}
    return made | {"dim_time": jobs.dim_time(spark, folder, least_year=None)}


def sound_rows(table: str, rows: DataFrame) -> DataFrame:
    """Rows of a star table that break no declared rule and share their key with no other row."""
    whole = broken_rules(rows, OPTIONAL.get(table, ()), _ranges(table)).where(F.size("broken") == 0).drop("broken")
    repeated = rows.groupBy(KEYS[table]).count().where("count > 1").select(KEYS[table])
    return whole.join(repeated, KEYS[table], "left_anti").select(*rows.columns)


def replace_if_sound(spark: SparkSession, table: str, rows: DataFrame, path: str) -> tuple[int, int]:
    """Replace a star table by ``rows`` unless one of them breaks a rule or repeats a key; returns the rows offered and those broken.

    The load is written beside the current version and checked as written; the
    table's pointer moves only if nothing is broken, so readers see the old rows
    or the new ones.
    """
    version = sinks.write_version(spark, rows, path, switch=False)
    checked = broken_rules(spark.read.schema(rows.schema).parquet(version), OPTIONAL.get(table, ()), _ranges(table))
    keys = checked.groupBy(KEYS[table]).agg(F.count("*").alias("n"), F.count_if(F.size("broken") > 0).alias("broken"))
    offered, violations = keys.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("broken"))), F.lit(0))).first()
    if not violations:
        sinks.switch_version(spark, path, version)
    return offered, violations


# ---------------------------------------------------------------- SQL statement of the result
# DuckDB SQL over the input tables (registered as views under their names).

_COLUMNS = {
    "dim_clients": (jobs.DIM_CLIENTS_SQL, "client_id name phone birthday email login address"),
    "dim_restaurants": (jobs.DIM_RESTAURANTS_SQL, "restaurant_id name phone email founding_day"),
    "dim_orders": (jobs.DIM_ORDERS_SQL, "order_id payed_by_bonuses cost payment bonus_for_visit final_status"),
    "dim_delivery": (jobs.DIM_DELIVERY_SQL, "delivery_id delivery_address delivery_time order_date_created"),
    "dim_deliveryman": (jobs.DIM_DELIVERYMAN_SQL, "id name"),
    "fact_deliveries": (jobs.FACT_DELIVERIES_SQL, "id delivery_id date_id client_id restaurant_id deliveryman_id order_id"),
    "courier_income_all_months": (jobs.COURIER_INCOME_ALL_MONTHS_SQL, "deliveryman_id deliveryman_name year month orders_amount rating " + " ".join(MONEY_COLUMNS)),
}
_MART_KEY = "printf('%s/%04d-%02d', deliveryman_id, year::INTEGER, month::INTEGER)"

ENFORCE_DECLARED_CONSTRAINTS_SQL = " UNION ALL ".join([
    f"SELECT '{table}' AS table_name, {KEYS.get(table, _MART_KEY)} AS row_key, '{column}' AS column_name, 'not_null' AS rule FROM ({sql}) WHERE {column} IS NULL"
    for table, (sql, columns) in _COLUMNS.items() for column in columns.split()
] + [
    f"SELECT 'courier_income_all_months', {_MART_KEY}, '{column}', 'precision' FROM ({jobs.COURIER_INCOME_ALL_MONTHS_SQL}) WHERE abs({column}) >= {most}"
    for column, most in [*((c, MONEY_BELOW) for c in MONEY_COLUMNS), ("rating", RATING_BELOW)]
] + [
    f"""SELECT DISTINCT 'dim_time', strftime(order_date_created, '%Y-%m-%d %H:%M:%S.%f'), 'year', 'range'
        FROM ({jobs.DIM_DELIVERY_SQL}) WHERE year(order_date_created) < 2023"""
])
