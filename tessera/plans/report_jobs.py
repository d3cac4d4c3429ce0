"""Reports on restaurants, menus and payments, and the comparison of tables with their change log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.text import read_timestamp
from tessera.operators import changes, marts, sales
from tessera.plans.delivery_jobs import DELIVERY_DETAIL_SQL
from tessera.sources import sinks
from tessera.sources.tables import read_table


def menu_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of every menu item, to find the ones that never sell or sell below their price."""
    return sales.menu_item_sales(read_table(spark, folder, "restaurant_docs"), read_table(spark, folder, "order_docs"))


def order_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """Time orders spend in each status per restaurant, to find slow kitchens and deliveries."""
    return sales.order_stage_times(read_table(spark, folder, "order_docs"))


def payments_by_client_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payments by the category that clients had when they paid."""
    return sales.payments_by_client_category(read_table(spark, folder, "payment"), read_table(spark, folder, "change_log"))


def courier_income_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """What each restaurant's deliveries bring in per month, and what couriers earn on them."""
    return sales.courier_income_by_restaurant(
        marts.deliveries_from_records(read_table(spark, folder, "delivery")), read_table(spark, folder, "order_docs"),
        read_table(spark, folder, "courier"), read_table(spark, folder, "restaurant_docs"))


def client_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients of each first-order month come back in later months, and what they spend."""
    return sales.client_retention(read_table(spark, folder, "order_docs"))


def courier_busy_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When couriers are busy and how many deliveries they carry at once, to plan shifts."""
    times = [read_timestamp("order_date_created").alias("started"), read_timestamp("delivery_time").alias("ended")]
    rows = read_table(spark, folder, "delivery").select("delivery_id", "deliveryman_id", *times)
    return sales.busy_periods(rows.where("deliveryman_id is not null and ended > started").dropDuplicates(["delivery_id"]))


def reconcile_source_with_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Keys on which the relational tables and their replayed change log disagree.

    The findings are written to ``target``, and the deleted keys also to a list
    of their own, which :func:`tessera.operators.changes.upsert` takes.
    """
    root, log = target or sinks.new_run_dir(spark, "reconcile"), read_table(spark, folder, "change_log")
    findings = reduce(DataFrame.unionByName, [changes.compare_with_log(read_table(spark, folder, t), log, t) for t in ("payment", "dish")])
    sinks.overwrite(findings, f"{root}/findings")
    found = spark.read.parquet(f"{root}/findings")
    sinks.overwrite(found.where("finding = 'deleted'").select("table_name", "row_key", "last_change"), f"{root}/deleted_keys")
    return found


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the input tables (registered as views under their names)
# stating what the jobs above return.

MENU_ITEM_SALES_SQL = """
    WITH m AS (SELECT _id."$oid" AS restaurant_id, i::INTEGER AS pos, menu[i] AS e
               FROM restaurant_docs, range(1, len(menu) + 1) r(i)),
    o AS (SELECT _id."$oid" AS order_id, restaurant.id."$oid" AS restaurant_id, unnest(ordered_dish) AS d FROM order_docs)
    SELECT m.restaurant_id, m.pos, m.e._id."$oid" AS item_id, m.e.name AS name, m.e.dish_category AS dish_category,
      m.e.price AS menu_price, count(DISTINCT o.order_id) AS orders, coalesce(sum(o.d.quantity), 0)::BIGINT AS quantity,
      coalesce(sum(o.d.price * o.d.quantity), 0)::BIGINT AS revenue,
      coalesce(sum((m.e.price - o.d.price) * o.d.quantity), 0)::BIGINT AS discount
    FROM m LEFT JOIN o ON o.restaurant_id = m.restaurant_id AND o.d.id."$oid" = m.e._id."$oid"
    GROUP BY ALL"""

_STATUS_TIME = """CASE WHEN regexp_full_match(coalesce({e}.time, {e}.order_date), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                   THEN try_cast(coalesce({e}.time, {e}.order_date) AS TIMESTAMP) END"""

ORDER_STAGE_TIMES_SQL = f"""
    WITH s AS (SELECT restaurant.id."$oid" AS restaurant_id, statuses[i].status AS status,
                 date_diff('second', {_STATUS_TIME.format(e='statuses[i]')}, {_STATUS_TIME.format(e='statuses[i - 1]')}) AS seconds
               FROM order_docs, range(2, len(statuses) + 1) r(i))
    SELECT restaurant_id, status, count(*) AS stays, avg(seconds) AS mean_seconds, max(seconds) AS longest_seconds
    FROM s WHERE seconds IS NOT NULL GROUP BY ALL"""

PAYMENTS_BY_CLIENT_CATEGORY_SQL = """
    WITH v AS (SELECT id, time, ("values"->>'client_id')::BIGINT AS client_id, ("values"->>'category_id')::INTEGER AS category_id
               FROM change_log WHERE table_name = 'client'),
    c AS (SELECT ("values"->>'category_id')::INTEGER AS category_id, arg_max({'name': "values"->>'name'}, (time, id)).name AS category_name
          FROM change_log WHERE table_name = 'category' GROUP BY 1),
    p AS (SELECT *, (SELECT arg_max({'c': v.category_id}, (v.time, v.id)).c FROM v
                     WHERE v.client_id = payment.client_id AND v.time <= payment.order_time) AS category_id
          FROM payment WHERE order_time IS NOT NULL)
    SELECT year(order_time)::SMALLINT AS year, month(order_time)::SMALLINT AS month, p.category_id, category_name,
      count(*) AS payments, count(DISTINCT client_id) AS clients,
      sum(order_sum)::DECIMAL(18,2) AS order_sum, sum(tips)::DECIMAL(18,2) AS tips
    FROM p LEFT JOIN c ON c.category_id = p.category_id GROUP BY ALL"""

COURIER_INCOME_BY_RESTAURANT_SQL = f"""
    WITH j AS (SELECT d.*, o.restaurant.id."$oid" AS restaurant_id, year(delivery_time)::SMALLINT AS year, month(delivery_time)::SMALLINT AS month
               FROM ({DELIVERY_DETAIL_SQL}) d JOIN order_docs o ON o._id."$oid" = d.order_id WHERE delivery_time IS NOT NULL),
    a AS (SELECT deliveryman_id, year, month, count(*) AS n, sum(cost) AS s, sum(rating) AS rs, count(rating) AS rc FROM j GROUP BY ALL),
    i AS (SELECT *, CASE WHEN rc > 0 AND rs < 8 * rc THEN greatest(s * 0.05, 400) WHEN rc > 0 AND rs >= 10 * rc THEN least(s * 0.1, 1000)
                    ELSE s * 0.05 END AS income FROM a WHERE s IS NOT NULL)
    SELECT restaurant_id, r.name AS restaurant_name, j.year, j.month, count(*)::INTEGER AS orders_amount,
      sum(cost)::DECIMAL(18,2) AS orders_total_cost, (sum(cost) * 0.5)::DECIMAL(18,2) AS company_commission,
      sum(CASE WHEN s = 0 THEN income::DOUBLE / n ELSE income::DOUBLE * coalesce(cost, 0) / s END) AS courier_income,
      sum(tips)::DECIMAL(18,2) AS tips
    FROM j LEFT JOIN i ON i.deliveryman_id = j.deliveryman_id AND i.year = j.year AND i.month = j.month
    LEFT JOIN restaurant_docs r ON r._id."$oid" = restaurant_id
    GROUP BY ALL"""


def _compared(table: str, columns: dict[str, str]) -> str:
    key, *others = columns
    image = ", ".join(f"""("values"->>'{c}')::{t} AS {c}""" for c, t in columns.items())
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM l.{c}" for c in others)
    return f"""
    SELECT '{table}' AS table_name, coalesce(s.{key}, l.{key}) AS row_key,
      CASE WHEN s.{key} IS NULL THEN 'deleted' WHEN l.{key} IS NULL THEN 'unlogged' ELSE 'different' END AS finding, l.time AS last_change
    FROM {table} s FULL JOIN (
      SELECT * FROM (SELECT id, time, {image} FROM change_log WHERE table_name = '{table}') WHERE {key} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY time DESC, id DESC) = 1) l ON s.{key} = l.{key}
    WHERE s.{key} IS NULL OR l.{key} IS NULL OR {differs}"""


RECONCILE_SOURCE_WITH_LOG_SQL = _compared("payment", {
    "payment_id": "BIGINT", "client_id": "BIGINT", "dish_id": "BIGINT", "dish_amount": "INTEGER", "order_id": "BIGINT",
    "order_time": "TIMESTAMP", "order_sum": "DECIMAL(10,2)", "tips": "DECIMAL(10,2)",
}) + " UNION ALL " + _compared("dish", {"dish_id": "BIGINT", "name": "VARCHAR", "price": "DECIMAL(10,2)"})

CLIENT_RETENTION_BY_COHORT_SQL = """
    WITH o AS (
      SELECT client.id."$oid" AS client, date_trunc('month', epoch_ms(TRY_CAST(order_date."$date"."$numberLong" AS BIGINT)))::DATE AS month, cost
      FROM order_docs),
    c AS (SELECT *, min(month) OVER (PARTITION BY client) AS cohort FROM o WHERE client IS NOT NULL AND month IS NOT NULL),
    size AS (SELECT cohort, count(DISTINCT client) AS cohort_clients FROM c GROUP BY cohort)
    SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_later, cohort_clients, count(DISTINCT client) AS active_clients,
      count(*) AS orders, sum(cost)::BIGINT AS revenue
    FROM c JOIN size USING (cohort) GROUP BY ALL"""

COURIER_BUSY_PERIODS_SQL = """
    WITH d AS (
      SELECT DISTINCT deliveryman_id AS c, delivery_id, TRY_CAST(order_date_created AS TIMESTAMP) AS s, TRY_CAST(delivery_time AS TIMESTAMP) AS e
      FROM delivery WHERE deliveryman_id IS NOT NULL),
    ok AS (SELECT * FROM d WHERE e > s),
    marked AS (
      SELECT *, coalesce(s > max(e) OVER (PARTITION BY c ORDER BY s, e, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS first
      FROM ok),
    numbered AS (SELECT *, sum(first::INT) OVER (PARTITION BY c ORDER BY s, e, delivery_id) AS n FROM marked),
    step AS (SELECT c, n, s AS t, 1 AS x FROM numbered UNION ALL SELECT c, n, e, -1 FROM numbered),
    level AS (SELECT c, n, sum(x) OVER (PARTITION BY c, n ORDER BY t, x ROWS UNBOUNDED PRECEDING) AS l FROM step),
    peak AS (SELECT c, n, max(l)::BIGINT AS peak FROM level GROUP BY ALL)
    SELECT c AS deliveryman_id, min(s) AS started_at, max(e) AS ended_at, count(*) AS deliveries, any_value(peak) AS peak
    FROM numbered JOIN peak USING (c, n) GROUP BY c, n"""
