"""Star schema of the delivery warehouse.

Dimensions keep the natural text keys of their sources; only the time
dimension and the fact carry dense surrogate ids. The fact has no foreign
keys: orders may name clients and restaurants found in no collection, and
such facts are kept (the ``orphan_order_references`` check reports them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keys import dense_ids


# Years up to this one break the time dimension's range check.
LEAST_YEAR = 2022


def dimension(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Project and rename: ``mapping`` is output column -> input column, in output order."""
    return df.select(*[F.col(f"`{src}`").alias(out) for out, src in mapping.items()])


CLIENT_DIM = {
    "client_id": "_id",
    "name": "name",
    "phone": "phone",
    "birthday": "birthday",
    "email": "email",
    "login": "login",
    "address": "address",
}
RESTAURANT_DIM = {
    "restaurant_id": "_id",
    "name": "name",
    "phone": "phone",
    "email": "email",
    "founding_day": "founding_day",
}
ORDER_DIM = {
    "order_id": "_id",
    "payed_by_bonuses": "payed_by_bonuses",
    "cost": "cost",
    "payment": "payment",
    "bonus_for_visit": "bonus_for_visit",
    "final_status": "final_status",
}
DELIVERY_DIM = {
    "delivery_id": "delivery_id",
    "delivery_address": "delivery_address",
    "delivery_time": "delivery_time",
    "order_date_created": "order_date_created",
    "rating": "rating",
    "tips": "tips",
}
COURIER_DIM = {"id": "_id", "name": "name"}


def dim_clients(flat_clients: DataFrame) -> DataFrame:
    return dimension(flat_clients, CLIENT_DIM)


def dim_restaurants(flat_restaurants: DataFrame) -> DataFrame:
    return dimension(flat_restaurants, RESTAURANT_DIM)


def dim_orders(flat_orders: DataFrame) -> DataFrame:
    return dimension(flat_orders, ORDER_DIM)


def dim_delivery(staged_delivery: DataFrame) -> DataFrame:
    """One row per delivery id of the staged snapshot."""
    return dimension(staged_delivery.dropDuplicates(["delivery_id"]), DELIVERY_DIM)


def dim_deliveryman(staged_courier: DataFrame) -> DataFrame:
    return dimension(staged_courier, COURIER_DIM)


def numbered_times(time_marks: DataFrame, start: int = 0, least_year: int | None = LEAST_YEAR) -> DataFrame:
    """Each distinct non-NULL ``time_mark`` with its parts and an id from start+1, those in range first.

    ``in_range`` is false for years up to ``least_year``: such times have no row in the time dimension,
    but facts still refer to them. Months and days are in range for any time.
    """
    tm = F.col("time_mark")
    out = F.lit(False) if least_year is None else F.year(tm) <= least_year
    marks = time_marks.select("time_mark").where(tm.isNotNull()).distinct().withColumn("out_of_range", out)
    return dense_ids(marks, ["out_of_range", "time_mark"], start=start).select(
        "id",
        "time_mark",
        F.year(tm).cast(T.ShortType()).alias("year"),
        F.month(tm).cast(T.ShortType()).alias("month"),
        F.dayofmonth(tm).cast(T.ShortType()).alias("day"),
        F.date_format(tm, "HH:mm:ss.SSSSSS").alias("time"),
        (~F.col("out_of_range")).alias("in_range"),
    )


def order_times(staged_delivery: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """All readable order times of the deliveries, numbered; with ``existing``, only those not in it, after its largest id."""
    marks = staged_delivery.select(F.col("order_date_created").alias("time_mark"))
    if existing is None:
        return numbered_times(marks)
    start = existing.agg(F.max("id")).first()[0] or 0
    return numbered_times(marks.join(existing.select("time_mark"), "time_mark", "left_anti"), start)


def dim_time(staged_delivery: DataFrame, start: int = 0, least_year: int | None = LEAST_YEAR) -> DataFrame:
    """One row per distinct order timestamp of the deliveries that passes the range check."""
    marks = staged_delivery.select(F.col("order_date_created").alias("time_mark"))
    return numbered_times(marks, start, least_year).where("in_range").drop("in_range")


def dim_time_append(existing: DataFrame, staged_delivery: DataFrame) -> DataFrame:
    """New time rows for timestamps not yet in ``existing``, in range or not, numbered after its largest id."""
    return order_times(staged_delivery, existing).drop("in_range")


FACT_COLUMNS = [
    "id",
    "delivery_id",
    "date_id",
    "client_id",
    "restaurant_id",
    "deliveryman_id",
    "order_id",
    "valid_from",
    "valid_to",
]


def fact_rows(staged_delivery: DataFrame, flat_orders: DataFrame, times: DataFrame, start: int = 0) -> DataFrame:
    """Fact rows: each delivery with a readable order time joined to its order.

    Deliveries whose order is unknown drop out. ``date_id`` comes from
    ``times`` (:func:`order_times`), which must hold every order timestamp of the
    deliveries, those outside the time dimension's range too.
    """
    deliveries = (
        staged_delivery.dropDuplicates(["delivery_id"])
        .where(F.col("order_date_created").isNotNull())
        .select("delivery_id", "order_id", "deliveryman_id", "order_date_created")
    )
    orders = flat_orders.select(
        F.col("_id").alias("order_id"),
        F.col("client").alias("client_id"),
        F.col("restaurant").alias("restaurant_id"),
    )
    times = times.select(F.col("time_mark").alias("order_date_created"), F.col("id").alias("date_id"))
    joined = deliveries.join(orders, "order_id").join(times, "order_date_created")
    numbered = dense_ids(joined, ["delivery_id"], start=start)
    return numbered.select(
        "id",
        "delivery_id",
        "date_id",
        "client_id",
        "restaurant_id",
        "deliveryman_id",
        "order_id",
        F.col("order_date_created").alias("valid_from"),
        F.lit(None).cast(T.TimestampNTZType()).alias("valid_to"),
    )
