"""Food-delivery reports, dimensions and document jobs over the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import documents, marts, quality, rest, star, watermarks
from tessera.operators.keys import dense_ids
from tessera.plans import defaults
from tessera.sources import sinks
from tessera.sources.tables import read_table


def _detail(spark: SparkSession, folder: str, year: int | None = None, month: int | None = None) -> DataFrame:
    return marts.delivery_detail(
        marts.deliveries_from_records(read_table(spark, folder, "delivery"), year, month),
        marts.orders_from_documents(read_table(spark, folder, "order_docs")),
        marts.couriers_from_records(read_table(spark, folder, "courier")),
    )


def courier_income(spark: SparkSession, folder: str, year: int, month: int) -> DataFrame:
    """Income of every courier with deliveries in the month."""
    return marts.courier_income_mart(_detail(spark, folder, year, month), year, month)


def courier_income_mart(spark: SparkSession, folder: str, year: int | None = None, month: int | None = None,
                        as_of=defaults.AS_OF, target: str | None = None) -> DataFrame:
    """Write the income mart of a month, by default the one before ``as_of``, whole to ``target`` and return it."""
    if year is None or month is None:
        year, month = marts.previous_month(as_of)
    path = f"{target or sinks.new_run_dir(spark, 'courier_income')}/deliveryman_income"
    sinks.overwrite(courier_income(spark, folder, year, month), path)
    return spark.read.parquet(path)


def courier_income_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of the income mart: every courier and month with deliveries."""
    return marts.courier_income_all_months(_detail(spark, folder))


def delivery_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows under the income mart: counted deliveries with courier and order cost."""
    return _detail(spark, folder)


def courier_totals(spark: SparkSession, folder: str) -> DataFrame:
    """All-time totals per courier."""
    return marts.courier_totals(_detail(spark, folder))


def deliveries_in_month(spark: SparkSession, folder: str, year: int = defaults.REPORT_YEAR,
                        month: int = defaults.REPORT_MONTH) -> DataFrame:
    """Deliveries whose delivery time falls in the month."""
    return marts.deliveries_from_records(read_table(spark, folder, "delivery"), year, month).select(
        "delivery_id", "deliveryman_id", "delivery_time")


def flatten_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents as flat staging rows: ids and dates unwrapped, references collapsed, arrays as the parent id."""
    return documents.flatten_documents(read_table(spark, folder, "order_docs"))


def flatten_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Client documents as flat staging rows."""
    return documents.flatten_documents(read_table(spark, folder, "customer_docs"))


def flatten_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant documents as flat staging rows, the menu replaced by the parent id."""
    return documents.flatten_documents(read_table(spark, folder, "restaurant_docs"))


def explode_ordered_dishes(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of ordered dishes: one text row per element, in array order."""
    return documents.explode_ordered_dishes(read_table(spark, folder, "order_docs"))


def explode_order_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of order statuses; the opening status's order_date is read as its time."""
    return documents.explode_statuses(read_table(spark, folder, "order_docs"))


def explode_restaurant_menu(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of restaurant menus: one text row per menu item."""
    return documents.explode_menu(read_table(spark, folder, "restaurant_docs"))


def number_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 1-based ordinal of every order document by its id text."""
    return documents.number_documents(read_table(spark, folder, "order_docs"))


def documents_changed_since(spark: SparkSession, folder: str, watermark=defaults.DOCUMENT_WATERMARK) -> DataFrame:
    """Documents of the three collections changed after the watermark (cut to seconds)."""
    out = None
    for collection, table in (("orders", "order_docs"), ("clients", "customer_docs"), ("restaurants", "restaurant_docs")):
        docs = documents.changed_since(read_table(spark, folder, table), watermark)
        rows = docs.select(
            F.lit(collection).alias("collection"),
            F.col("_id").getField("$oid").alias("_id"),
            documents.bdate("update_time").alias("update_time"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def dim_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client dimension: one row per client document with its contact fields as text."""
    return star.dim_clients(documents.flatten_documents(read_table(spark, folder, "customer_docs")))


def dim_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurant dimension: one row per restaurant document."""
    return star.dim_restaurants(documents.flatten_documents(read_table(spark, folder, "restaurant_docs")))


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order dimension: money fields as text and the final status per order."""
    return star.dim_orders(documents.flatten_documents(read_table(spark, folder, "order_docs")))


def dim_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery dimension: one row per delivery id with times, rating and tips."""
    return star.dim_delivery(rest.stage_delivery(read_table(spark, folder, "delivery")))


def dim_deliveryman(spark: SparkSession, folder: str) -> DataFrame:
    """Courier dimension: one row per courier record."""
    return star.dim_deliveryman(rest.stage_courier(read_table(spark, folder, "courier")))


def dim_time(spark: SparkSession, folder: str, least_year: int | None = star.LEAST_YEAR) -> DataFrame:
    """Time dimension of the delivery order timestamps; those that break the range check are left out."""
    return star.dim_time(rest.stage_delivery(read_table(spark, folder, "delivery")), least_year=least_year)


def fact_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery fact joined to orders and the time dimension."""
    staged = rest.stage_delivery(read_table(spark, folder, "delivery"))
    orders = documents.flatten_documents(read_table(spark, folder, "order_docs"))
    return star.fact_rows(staged, orders, star.order_times(staged))


def assign_surrogate_ids(spark: SparkSession, folder: str, current_max: int = 0) -> DataFrame:
    """Dense ids after ``current_max`` for the distinct delivery ids."""
    ids = read_table(spark, folder, "delivery").select("delivery_id").distinct()
    return dense_ids(ids, ["delivery_id"], start=current_max)


def orphan_order_references(spark: SparkSession, folder: str) -> DataFrame:
    """Orders naming a client or restaurant that no collection holds."""
    return quality.orphan_references(
        read_table(spark, folder, "order_docs"),
        read_table(spark, folder, "customer_docs"),
        read_table(spark, folder, "restaurant_docs"),
    )


def unmatched_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery records that drop out of the star, with the first failing reason."""
    return quality.unmatched_deliveries(
        rest.stage_delivery(read_table(spark, folder, "delivery")),
        read_table(spark, folder, "order_docs"),
        read_table(spark, folder, "courier"),
    )


def check_time_dim_range(spark: SparkSession, folder: str, min_year: int = 2022) -> DataFrame:
    """Time-dimension rows breaking the year, month or day range checks."""
    return quality.range_violations(dim_time(spark, folder, least_year=None), min_year)


def document_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Document high-water mark over the three collections, cut to seconds, with the floor."""
    return watermarks.document_watermark(*[read_table(spark, folder, t) for t in ("order_docs", "customer_docs", "restaurant_docs")])


def change_log_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Change-log high-water mark at full precision."""
    return watermarks.log_watermark(read_table(spark, folder, "change_log"))


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the input tables (registered as views under their names)
# stating what the jobs above return with their default parameters.

READ_DELIVERY_SQL = """
    SELECT DISTINCT delivery_id, order_id, deliveryman_id, delivery_address, rating, tips,
      CASE WHEN regexp_full_match(order_date_created, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
           THEN try_cast(order_date_created AS TIMESTAMP) END AS order_date_created,
      CASE WHEN regexp_full_match(delivery_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
           THEN try_cast(delivery_time AS TIMESTAMP) END AS delivery_time
    FROM delivery"""

DELIVERY_DETAIL_SQL = f"""
    WITH d AS ({READ_DELIVERY_SQL})
    SELECT d.delivery_id, d.deliveryman_id, c.name AS deliveryman_name, d.order_id, o.cost,
           d.rating, d.tips, d.delivery_time
    FROM d JOIN order_docs o ON d.order_id = o._id."$oid" JOIN courier c ON d.deliveryman_id = c._id"""

_INCOME_COLUMNS = """
      n::INTEGER AS orders_amount,
      s::DECIMAL(18,2) AS orders_total_cost,
      (CASE WHEN rc > 0 THEN ((rs * 200 + rc) // (2 * rc)) * 0.01 END)::DECIMAL(4,2) AS rating,
      round(s * 0.5, 2)::DECIMAL(18,2) AS company_commission,
      round(CASE WHEN rc > 0 AND rs < 8 * rc THEN CASE WHEN s * 0.05 < 400 THEN 400 ELSE s * 0.05 END
                 WHEN rc > 0 AND rs >= 10 * rc THEN CASE WHEN s * 0.10 > 1000 THEN 1000 ELSE s * 0.10 END
                 ELSE s * 0.05 END, 2)::DECIMAL(18,2) AS deliveryman_order_income,
      t::DECIMAL(18,2) AS tips"""

_AGGREGATES = """count(*) AS n, sum(cost)::DECIMAL(38,0) AS s, sum(rating)::BIGINT AS rs,
             count(rating) AS rc, sum(tips)::DECIMAL(38,0) AS t"""

COURIER_INCOME_MART_SQL = f"""
    WITH j AS ({DELIVERY_DETAIL_SQL}),
    a AS (SELECT deliveryman_id, deliveryman_name, {_AGGREGATES}
          FROM j WHERE delivery_time >= TIMESTAMP '2024-12-01' AND delivery_time < TIMESTAMP '2025-01-01'
          GROUP BY deliveryman_id, deliveryman_name)
    SELECT deliveryman_id, deliveryman_name, 2024::SMALLINT AS year, 12::SMALLINT AS month, {_INCOME_COLUMNS}
    FROM a"""

COURIER_INCOME_ALL_MONTHS_SQL = f"""
    WITH j AS ({DELIVERY_DETAIL_SQL}),
    a AS (SELECT deliveryman_id, deliveryman_name, year(delivery_time)::SMALLINT AS year,
                 month(delivery_time)::SMALLINT AS month, {_AGGREGATES}
          FROM j WHERE delivery_time IS NOT NULL GROUP BY ALL)
    SELECT deliveryman_id, deliveryman_name, year, month, {_INCOME_COLUMNS}
    FROM a"""

COURIER_TOTALS_SQL = f"""
    WITH j AS ({DELIVERY_DETAIL_SQL}),
    a AS (SELECT deliveryman_id, deliveryman_name, {_AGGREGATES} FROM j GROUP BY ALL)
    SELECT deliveryman_id, deliveryman_name, n::INTEGER AS orders_amount, s::DECIMAL(18,2) AS orders_total_cost,
      (CASE WHEN rc > 0 THEN ((rs * 200 + rc) // (2 * rc)) * 0.01 END)::DECIMAL(4,2) AS rating,
      t::DECIMAL(18,2) AS tips
    FROM a"""

DELIVERIES_IN_MONTH_SQL = f"""
    WITH d AS ({READ_DELIVERY_SQL})
    SELECT delivery_id, deliveryman_id, delivery_time FROM d
    WHERE delivery_time >= TIMESTAMP '2024-12-01' AND delivery_time < TIMESTAMP '2025-01-01'"""

_MS = """(TIMESTAMP '1970-01-01' + to_milliseconds(try_cast({c}."$date"."$numberLong" AS BIGINT)))"""

FLATTEN_ORDERS_SQL = f"""
    SELECT _id."$oid" AS _id, restaurant.id."$oid" AS restaurant, {_MS.format(c='order_date')} AS order_date,
      client.id."$oid" AS client, CASE WHEN ordered_dish IS NOT NULL THEN _id."$oid" END AS ordered_dish,
      payed_by_bonuses::VARCHAR AS payed_by_bonuses, cost::VARCHAR AS cost, payment::VARCHAR AS payment,
      bonus_for_visit::VARCHAR AS bonus_for_visit, CASE WHEN statuses IS NOT NULL THEN _id."$oid" END AS statuses,
      final_status, {_MS.format(c='update_time')} AS update_time
    FROM order_docs"""

FLATTEN_CUSTOMERS_SQL = f"""
    SELECT _id."$oid" AS _id, name, phone, birthday, email, login, address, {_MS.format(c='update_time')} AS update_time
    FROM customer_docs"""

FLATTEN_RESTAURANTS_SQL = f"""
    SELECT _id."$oid" AS _id, name, phone, email, founding_day,
      CASE WHEN menu IS NOT NULL THEN _id."$oid" END AS menu, {_MS.format(c='update_time')} AS update_time
    FROM restaurant_docs"""

EXPLODE_ORDERED_DISHES_SQL = """
    SELECT _id."$oid" AS ordered_dish_id, i::INTEGER AS pos, ordered_dish[i].id."$oid" AS id,
      ordered_dish[i].name AS name, ordered_dish[i].price::VARCHAR AS price, ordered_dish[i].quantity::VARCHAR AS quantity
    FROM order_docs, range(1, len(ordered_dish) + 1) r(i) WHERE ordered_dish IS NOT NULL"""

EXPLODE_ORDER_STATUSES_SQL = """
    SELECT _id."$oid" AS statuses_id, i::INTEGER AS pos, statuses[i].status AS status,
      coalesce(statuses[i].time, statuses[i].order_date) AS time
    FROM order_docs, range(1, len(statuses) + 1) r(i) WHERE statuses IS NOT NULL"""

EXPLODE_RESTAURANT_MENU_SQL = """
    SELECT _id."$oid" AS menu_id, i::INTEGER AS pos, menu[i]._id."$oid" AS _id, menu[i].name AS name,
      menu[i].price::VARCHAR AS price, menu[i].dish_category AS dish_category
    FROM restaurant_docs, range(1, len(menu) + 1) r(i) WHERE menu IS NOT NULL"""

NUMBER_DOCUMENTS_SQL = """
    SELECT _id."$oid" AS _id, row_number() OVER (ORDER BY _id."$oid" COLLATE C)::BIGINT AS ordinal FROM order_docs"""

DOCUMENTS_CHANGED_SINCE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS collection, _id."$oid" AS _id, {_MS.format(c='update_time')} AS update_time FROM {table}
        WHERE date_trunc('second', {_MS.format(c='update_time')}) > TIMESTAMP '2024-07-01 00:00:00'"""
    for name, table in (("orders", "order_docs"), ("clients", "customer_docs"), ("restaurants", "restaurant_docs"))
)

DOCUMENT_WATERMARK_SQL = f"""
    SELECT greatest(coalesce(max(date_trunc('second', t)), TIMESTAMP '2010-04-22 10:07:02'),
                    TIMESTAMP '2010-04-22 10:07:02') AS watermark
    FROM (SELECT {_MS.format(c='update_time')} AS t FROM order_docs
          UNION ALL SELECT {_MS.format(c='update_time')} FROM customer_docs
          UNION ALL SELECT {_MS.format(c='update_time')} FROM restaurant_docs)"""

CHANGE_LOG_WATERMARK_SQL = "SELECT max(time) AS watermark FROM change_log"

DIM_CLIENTS_SQL = "SELECT _id.\"$oid\" AS client_id, name, phone, birthday, email, login, address FROM customer_docs"
DIM_RESTAURANTS_SQL = "SELECT _id.\"$oid\" AS restaurant_id, name, phone, email, founding_day FROM restaurant_docs"
DIM_ORDERS_SQL = """
    SELECT _id."$oid" AS order_id, payed_by_bonuses::VARCHAR AS payed_by_bonuses, cost::VARCHAR AS cost,
      payment::VARCHAR AS payment, bonus_for_visit::VARCHAR AS bonus_for_visit, final_status FROM order_docs"""
DIM_DELIVERY_SQL = f"""
    SELECT delivery_id, delivery_address, delivery_time, order_date_created, rating::VARCHAR AS rating,
      tips::VARCHAR AS tips FROM ({READ_DELIVERY_SQL})"""
DIM_DELIVERYMAN_SQL = "SELECT _id AS id, name FROM courier"

DIM_TIME_SQL = f"""
    SELECT row_number() OVER (ORDER BY time_mark)::BIGINT AS id, time_mark, year(time_mark)::SMALLINT AS year,
      month(time_mark)::SMALLINT AS month, day(time_mark)::SMALLINT AS day, strftime(time_mark, '%H:%M:%S.%f') AS time
    FROM (SELECT DISTINCT order_date_created AS time_mark FROM ({READ_DELIVERY_SQL}) WHERE order_date_created IS NOT NULL)"""

FACT_DELIVERIES_SQL = f"""
    WITH d AS ({READ_DELIVERY_SQL}),
    t AS ({DIM_TIME_SQL}),
    j AS (SELECT d.delivery_id, t.id AS date_id, o.client.id."$oid" AS client_id, o.restaurant.id."$oid" AS restaurant_id,
                 d.deliveryman_id, d.order_id, d.order_date_created AS valid_from
          FROM d JOIN order_docs o ON d.order_id = o._id."$oid" JOIN t ON t.time_mark = d.order_date_created)
    SELECT row_number() OVER (ORDER BY delivery_id COLLATE C)::BIGINT AS id, delivery_id, date_id, client_id,
      restaurant_id, deliveryman_id, order_id, valid_from, NULL::TIMESTAMP AS valid_to FROM j"""

ASSIGN_SURROGATE_IDS_SQL = """
    SELECT delivery_id, row_number() OVER (ORDER BY delivery_id COLLATE C)::BIGINT AS id
    FROM (SELECT DISTINCT delivery_id FROM delivery)"""

ORPHAN_ORDER_REFERENCES_SQL = """
    SELECT _id."$oid" AS _id, 'client' AS reference, client.id."$oid" AS ref_id FROM order_docs
    WHERE client.id."$oid" IS NOT NULL AND client.id."$oid" NOT IN (SELECT _id."$oid" FROM customer_docs)
    UNION ALL
    SELECT _id."$oid", 'restaurant', restaurant.id."$oid" FROM order_docs
    WHERE restaurant.id."$oid" IS NOT NULL AND restaurant.id."$oid" NOT IN (SELECT _id."$oid" FROM restaurant_docs)"""

UNMATCHED_DELIVERIES_SQL = f"""
    WITH d AS ({READ_DELIVERY_SQL})
    SELECT delivery_id, order_id, reason FROM (
      SELECT delivery_id, order_id,
        CASE WHEN order_id NOT IN (SELECT _id."$oid" FROM order_docs) THEN 'order'
             WHEN deliveryman_id IS NULL OR deliveryman_id NOT IN (SELECT _id FROM courier) THEN 'courier'
             WHEN order_date_created IS NULL THEN 'time' END AS reason
      FROM d) WHERE reason IS NOT NULL"""

CHECK_TIME_DIM_RANGE_SQL = f"""
    SELECT time_mark, year, month, day,
      CASE WHEN year <= 2022 THEN 'year' WHEN month NOT BETWEEN 1 AND 12 THEN 'month'
           WHEN day NOT BETWEEN 1 AND 31 THEN 'day' END AS violation
    FROM ({DIM_TIME_SQL})
    WHERE year <= 2022 OR month NOT BETWEEN 1 AND 12 OR day NOT BETWEEN 1 AND 31"""
