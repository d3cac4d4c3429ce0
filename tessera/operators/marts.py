"""Reporting marts: courier income and the age profile of the busiest chat groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.hashing import hash_value
from tessera.functions.money import age_band, commission, courier_income
from tessera.functions.text import oid, read_timestamp

MONEY = T.DecimalType(18, 2)
RATING = T.DecimalType(4, 2)
WHOLE = T.DecimalType(38, 0)

MART_COLUMNS = [
    "deliveryman_id",
    "deliveryman_name",
    "year",
    "month",
    "orders_amount",
    "orders_total_cost",
    "rating",
    "company_commission",
    "deliveryman_order_income",
    "tips",
]


# ---------------------------------------------------------------- courier income


def deliveries_from_records(delivery: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Delivery records, one per delivery id, with typed times, rating and tips.

    Records repeated under one delivery id are copies, so a plain ``distinct``
    (hash aggregation, combined map-side) collapses them. With ``year`` and
    ``month`` only deliveries of that month are kept; the text range is
    checked first so the predicate reaches the Parquet scan and prunes row
    groups, then the exact parsed range applies.
    """
    rows = delivery
    if year is not None and month is not None:
        start, nxt = month_bounds(year, month)
        text = F.col("delivery_time")
        rows = rows.where((text >= F.lit(start.strftime("%Y-%m-%d"))) & (text < F.lit(nxt.strftime("%Y-%m-%d"))))
    typed = rows.select(
        "delivery_id",
        "order_id",
        "deliveryman_id",
        read_timestamp("delivery_time").alias("delivery_time"),
        F.col("rating").try_cast(T.IntegerType()).alias("rating"),
        F.col("tips").try_cast(T.IntegerType()).alias("tips"),
    ).distinct()
    return typed if year is None else in_month(typed, year, month)


def orders_from_documents(order_docs: DataFrame) -> DataFrame:
    return order_docs.select(oid("_id").alias("order_id"), F.col("cost").try_cast(T.LongType()).alias("cost"))


def couriers_from_records(courier: DataFrame) -> DataFrame:
    return courier.select(F.col("_id").alias("deliveryman_id"), F.col("name").alias("deliveryman_name"))


def delivery_detail(deliveries: DataFrame, orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Counted deliveries: those whose order and courier are known, with order cost and courier name.

    Inputs are normalised frames: ``deliveries(delivery_id, order_id,
    deliveryman_id, delivery_time, rating, tips)`` unique on delivery_id,
    ``orders(order_id, cost)`` and ``couriers(deliveryman_id, deliveryman_name)``.
    Deliveries and orders both grow with the data, so they meet in a shuffle
    join on the order id; the courier catalogue stays small and the planner
    broadcasts it when its measured size is under the broadcast threshold.
    """
    return deliveries.join(orders, "order_id").join(couriers, "deliveryman_id").select(
        "delivery_id",
        "deliveryman_id",
        "deliveryman_name",
        "order_id",
        "cost",
        "rating",
        "tips",
        "delivery_time",
    )


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, nxt


def previous_month(as_of: dt.date | None = None) -> tuple[int, int]:
    """The month before ``as_of`` (today by default), January rolling back a year."""
    as_of = as_of or dt.date.today()
    return (as_of.year - 1, 12) if as_of.month == 1 else (as_of.year, as_of.month - 1)


def in_month(detail: DataFrame, year: int, month: int, time_col: str = "delivery_time") -> DataFrame:
    """Rows whose ``time_col`` lies in the calendar month; a range, so the scan can prune."""
    start, nxt = month_bounds(year, month)
    t = F.col(time_col)
    return detail.where((t >= F.lit(start).cast(T.TimestampNTZType())) & (t < F.lit(nxt).cast(T.TimestampNTZType())))


def _mean_2dp(total: str, count: str) -> Column:
    return F.when(
        F.col(count) > 0,
        (F.expr(f"(`{total}` * 200 + `{count}`) div (`{count}` * 2)").cast(WHOLE) / F.lit(100)).cast(RATING),
    )


def courier_aggregates(detail: DataFrame, by_month: bool) -> DataFrame:
    """Per courier (and month): counts and exact sums, partially aggregated before the shuffle."""
    keys = [F.col("deliveryman_id"), F.col("deliveryman_name")]
    if by_month:
        keys += [
            F.year("delivery_time").cast(T.ShortType()).alias("year"),
            F.month("delivery_time").cast(T.ShortType()).alias("month"),
        ]
    return detail.groupBy(*keys).agg(
        F.count(F.lit(1)).cast(T.IntegerType()).alias("orders_amount"),
        F.sum(F.col("cost").cast(WHOLE)).alias("_cost"),
        F.sum(F.col("rating").cast(T.LongType())).alias("_rating_sum"),
        F.count("rating").alias("_rating_count"),
        F.sum(F.col("tips").cast(WHOLE)).alias("_tips"),
    )


def income_columns(agg: DataFrame) -> list[Column]:
    s = F.col("_cost")
    return [
        F.col("orders_amount"),
        F.round(s, 2).cast(MONEY).alias("orders_total_cost"),
        _mean_2dp("_rating_sum", "_rating_count").alias("rating"),
        F.round(commission(s), 2).cast(MONEY).alias("company_commission"),
        F.round(courier_income(s, F.col("_rating_sum"), F.col("_rating_count")), 2)
        .cast(MONEY)
        .alias("deliveryman_order_income"),
        F.round(F.col("_tips"), 2).cast(MONEY).alias("tips"),
    ]


def courier_income_mart(detail: DataFrame, year: int, month: int) -> DataFrame:
    """Income mart of one month: one row per courier with a delivery in it."""
    agg = courier_aggregates(in_month(detail, year, month), by_month=False)
    return agg.select(
        "deliveryman_id",
        "deliveryman_name",
        F.lit(year).cast(T.ShortType()).alias("year"),
        F.lit(month).cast(T.ShortType()).alias("month"),
        *income_columns(agg),
    )


def courier_income_all_months(detail: DataFrame) -> DataFrame:
    """Income mart of every month with deliveries, one row per courier and month."""
    agg = courier_aggregates(detail.where(F.col("delivery_time").isNotNull()), by_month=True)
    return agg.select("deliveryman_id", "deliveryman_name", "year", "month", *income_columns(agg))


def income_from_aggregates(agg: DataFrame) -> DataFrame:
    """Mart rows from per courier-month aggregates (as kept by the streaming mart)."""
    return agg.select("deliveryman_id", "deliveryman_name", "year", "month", *income_columns(agg))


def courier_totals(detail: DataFrame) -> DataFrame:
    """All-time totals per courier: deliveries, order value, mean rating, tips."""
    agg = courier_aggregates(detail, by_month=False)
    return agg.select(
        "deliveryman_id",
        "deliveryman_name",
        "orders_amount",
        F.round(F.col("_cost"), 2).cast(MONEY).alias("orders_total_cost"),
        _mean_2dp("_rating_sum", "_rating_count").alias("rating"),
        F.round(F.col("_tips"), 2).cast(MONEY).alias("tips"),
    )


# ---------------------------------------------------------------- busiest groups


def message_counts_per_group(chats: DataFrame) -> DataFrame:
    """Distinct messages and distinct non-NULL senders per group."""
    return (
        chats.where(F.col("msg_group_id").isNotNull())
        .groupBy("msg_group_id")
        .agg(
            F.countDistinct("msg_id").alias("message_count"),
            F.countDistinct("msg_from").alias("sender_count"),
        )
    )


def top_groups(chats: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` groups with most distinct messages; ties go to the smaller group hash.

    The ranking keeps only ``k`` rows, so it runs as a bounded top-k after the
    per-group counts.
    """
    counts = (
        chats.where(F.col("msg_group_id").isNotNull())
        .groupBy("msg_group_id")
        .agg(F.countDistinct("msg_id").alias("message_count"))
        .withColumn("hk_group_id", hash_value(F.col("msg_group_id"), T.LongType()))
    )
    top = counts.orderBy(F.desc("message_count"), F.asc("hk_group_id")).limit(k)
    rank = Window.orderBy(F.desc("message_count"), F.asc("hk_group_id"))
    return top.select(
        "msg_group_id", "hk_group_id", "message_count", F.row_number().over(rank).cast("int").alias("rank")
    )


def top_group_messages(chats: DataFrame, top: DataFrame) -> DataFrame:
    """Distinct messages of the top groups; ``top`` has at most k rows, so it is broadcast."""
    return (
        chats.where(F.col("msg_group_id").isNotNull())
        .join(F.broadcast(top.select("msg_group_id")), "msg_group_id", "left_semi")
        .select("msg_id", "msg_group_id")
        .distinct()
    )


def top_group_authors(chats: DataFrame, top: DataFrame) -> DataFrame:
    """Distinct non-NULL senders of the top groups' messages."""
    return (
        chats.where(F.col("msg_group_id").isNotNull() & F.col("msg_from").isNotNull())
        .join(F.broadcast(top.select("msg_group_id")), "msg_group_id", "left_semi")
        .select(F.col("msg_from").alias("person_id"))
        .distinct()
    )


def people_age_bands(people: DataFrame, as_of: dt.date) -> DataFrame:
    """Age by calendar year as of ``as_of``, and its band, for every person."""
    age = (F.year(F.lit(as_of)) - F.year("date_of_birthday")).cast(T.IntegerType())
    return people.select(F.col("id").alias("person_id"), age.alias("age"), age_band(age).alias("age_group"))


def age_group_mart(authors: DataFrame, people: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct authors per age band, for authors that are known people; sorted by band."""
    bands = people_age_bands(people, as_of)
    return (
        authors.join(bands, "person_id")
        .groupBy("age_group")
        .agg(F.countDistinct("person_id").alias("user_count"))
        .orderBy("age_group")
    )


def json_map_totals(texts: DataFrame, json_col: str = "amounts", key: str = "_id") -> DataFrame:
    """Parse JSON objects of id -> amount and total their values exactly, per object."""
    exact = T.DecimalType(38, 6)
    amounts = F.from_json(F.col(json_col), T.MapType(T.StringType(), exact))
    total = F.aggregate(
        F.map_values(amounts), F.lit(0).cast(exact), lambda acc, x: (acc + F.coalesce(x, F.lit(0))).cast(exact)
    )
    return texts.select(key, F.round(total, 2).cast(MONEY).alias("total"))
