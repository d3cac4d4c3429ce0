"""Reports on restaurants, menus and payments, computed from the order and delivery data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.money import commission, courier_income
from tessera.functions.text import bdate, oid, read_timestamp
from tessera.operators import changes
from tessera.operators.marts import MONEY, WHOLE


def _year_month(time: str) -> list[Column]:
    return [F.year(time).cast(T.ShortType()).alias("year"), F.month(time).cast(T.ShortType()).alias("month")]


def menu_item_sales(restaurant_docs: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Orders, portions, revenue and discount of every menu item, unsold ones included.

    Ordered dishes are totalled per restaurant and item before they meet the
    menus, so a busy restaurant never lands in one task.
    """
    ordered = order_docs.select(
        F.col("_id.$oid").alias("order_id"), F.col("restaurant.id.$oid").alias("restaurant_id"), F.explode("ordered_dish").alias("d")
    ).select("order_id", "restaurant_id", F.col("d.id.$oid").alias("item_id"), "d.price", "d.quantity")
    sold = ordered.where("restaurant_id IS NOT NULL AND item_id IS NOT NULL").groupBy("restaurant_id", "item_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("quantity"))).alias("priced"),
    )
    menu = restaurant_docs.select(oid("_id").alias("restaurant_id"), F.posexplode("menu").alias("at", "m")).select(
        "restaurant_id", (F.col("at") + 1).alias("pos"), F.col("m._id.$oid").alias("item_id"),
        "m.name", "m.dish_category", F.col("m.price").alias("menu_price"))
    none = F.lit(0).cast(T.LongType())
    discount = F.col("menu_price") * F.col("priced") - F.col("revenue")
    return menu.join(sold, ["restaurant_id", "item_id"], "left").select(
        "restaurant_id", "pos", "item_id", "name", "dish_category", "menu_price",
        *[F.coalesce(c, none).alias(c) for c in ("orders", "quantity", "revenue")],
        F.coalesce(discount, none).alias("discount"))


def order_stage_times(order_docs: DataFrame) -> DataFrame:
    """Number, mean and greatest length of the stays in each status, per restaurant.

    A history is newest first, so a stay ends at the time of the element before.
    Pairs with an unreadable time have no length and are left out.
    """

    def time(status: Column) -> Column:
        text = F.coalesce(status["time"], status["order_date"])
        return F.when(~text.contains("."), read_timestamp(text))

    marks = F.transform("statuses", lambda s: F.struct(s["status"].alias("status"), time(s).alias("time")))
    history = order_docs.select(F.col("restaurant.id.$oid").alias("restaurant_id"), marks.alias("marks"))
    stays = history.select("restaurant_id", F.explode(F.transform(
        F.slice("marks", 2, F.size("marks")),
        lambda s, i: F.struct(s["status"].alias("status"), F.timestamp_diff("SECOND", s["time"], F.col("marks")[i]["time"]).alias("seconds")),
    )).alias("s")).select("restaurant_id", "s.*")
    return stays.where("seconds IS NOT NULL").groupBy("restaurant_id", "status").agg(
        F.count("*").alias("stays"), F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("longest_seconds"))


def with_client_category(payments: DataFrame, log: DataFrame) -> DataFrame:
    """Payments with the ``category_id`` their client had at ``order_time``; NULL where none is known.

    Payments and logged client versions meet per client and day, together with
    the last version from before that day. So a client with a large share of
    all payments is spread over many tasks, and no payment is paired with more
    than one version.
    """
    day = F.unix_date(F.to_date("at")).alias("day")
    versions = changes.decode(log, "client").where("client_id IS NOT NULL").select(
        "client_id", F.col("time").alias("at"), "log_id", F.struct("category_id").alias("version")).select("*", day)
    known = payments.where("client_id IS NOT NULL").withColumn("at", F.col("order_time")).select("*", day)

    last_of_day = versions.groupBy("client_id", "day").agg(F.max_by("version", F.struct("at", "log_id")).alias("version"))
    days = known.select("client_id", "day").distinct().withColumn("version", F.lit(None).cast(last_of_day.schema["version"].dataType))
    so_far = Window.partitionBy("client_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    earlier = last_of_day.unionByName(days).withColumn("earlier", F.last("version", ignorenulls=True).over(so_far)).where(
        "version IS NULL AND earlier IS NOT NULL").select("client_id", "day", F.col("earlier").alias("version"))

    # In a day: the version from before (no time), then by time, versions ahead of the payments made at the same moment.
    rows = known.withColumn("paid", F.lit(True)).unionByName(
        versions.unionByName(earlier, allowMissingColumns=True).withColumn("paid", F.lit(False)), allowMissingColumns=True)
    until_now = Window.partitionBy("client_id", "day").orderBy(F.asc_nulls_first("at"), "paid", "log_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    dated = rows.withColumn("category_id", F.last("version", ignorenulls=True).over(until_now)["category_id"]).where("paid")
    unknown = payments.where("client_id IS NULL").withColumn("category_id", F.lit(None).cast(T.IntegerType()))
    return dated.select(*payments.columns, "category_id").unionByName(unknown)


def payments_by_client_category(payments: DataFrame, log: DataFrame) -> DataFrame:
    """Payments, paying clients and sums per month and the category clients had when they paid."""
    dated = payments.where("order_time IS NOT NULL").select("client_id", "order_time", "order_sum", "tips")
    totals = with_client_category(dated, log).groupBy(*_year_month("order_time"), "category_id").agg(
        F.count("*").alias("payments"), F.countDistinct("client_id").alias("clients"),
        F.sum("order_sum").cast(MONEY).alias("order_sum"), F.sum("tips").cast(MONEY).alias("tips"))
    names = changes.current_state(log, "category").select("category_id", F.col("name").alias("category_name"))
    return totals.join(names, "category_id", "left").select(
        "year", "month", "category_id", "category_name", "payments", "clients", "order_sum", "tips")


def courier_income_by_restaurant(deliveries: DataFrame, order_docs: DataFrame, courier: DataFrame, restaurant_docs: DataFrame) -> DataFrame:
    """Order value per restaurant and month, and the part of the couriers' income earned on it.

    A courier's income of a month is divided in proportion to order cost, or
    equally where the costs add up to nothing. Deliveries are first totalled
    per courier, month and restaurant, which leaves a courier at most one row
    per restaurant and month.
    """
    orders = order_docs.select(
        oid("_id").alias("order_id"), F.col("cost").try_cast(T.LongType()).alias("cost"), F.col("restaurant.id.$oid").alias("restaurant_id"))
    known = courier.select(F.col("_id").alias("deliveryman_id"))
    parts = deliveries.where("delivery_time IS NOT NULL").join(orders, "order_id").groupBy(
        "deliveryman_id", *_year_month("delivery_time"), "restaurant_id").agg(
        F.count("*").alias("n"), F.sum(F.col("cost").cast(WHOLE)).alias("cost"), F.sum(F.col("tips").cast(WHOLE)).alias("tips"),
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count")).join(known, "deliveryman_id", "left_semi")

    of_month = Window.partitionBy("deliveryman_id", "year", "month")
    whole = {c: F.sum(c).over(of_month).alias(f"all_{c}") for c in ("n", "cost", "rating_sum", "rating_count")}
    parts = parts.select("*", *whole.values())
    income = courier_income(F.col("all_cost"), F.col("all_rating_sum"), F.col("all_rating_count")).cast("double")
    share = F.when(F.col("all_cost") == 0, F.col("n") / F.col("all_n")).otherwise(
        F.coalesce("cost", F.lit(0)).cast("double") / F.nullif(F.col("all_cost"), F.lit(0)).cast("double"))
    names = restaurant_docs.select(oid("_id").alias("restaurant_id"), F.col("name").alias("restaurant_name"))
    return parts.withColumn("income", income * share).groupBy("restaurant_id", "year", "month").agg(
        F.sum("n").cast(T.IntegerType()).alias("orders_amount"),
        F.sum("cost").cast(MONEY).alias("orders_total_cost"),
        commission(F.sum("cost")).cast(MONEY).alias("company_commission"),
        F.sum("income").alias("courier_income"),
        F.sum("tips").cast(MONEY).alias("tips"),
    ).join(names, "restaurant_id", "left").select(
        "restaurant_id", "restaurant_name", "year", "month", "orders_amount", "orders_total_cost", "company_commission", "courier_income", "tips")


def client_retention(order_docs: DataFrame) -> DataFrame:
    """Clients by the month of their first order, and how many of them order again in each later month.

    Orders are summed per client and month first, so a busy client is a few rows.
    """
    orders = order_docs.select(oid(F.col("client.id")).alias("client"), F.trunc(bdate("order_date"), "month").alias("month"), "cost")
    active = orders.where("client is not null and month is not null").groupBy("client", "month").agg(F.count("*").alias("orders"), F.sum("cost").alias("revenue"))
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("client")))
    later = F.months_between("month", "cohort").cast("int")
    cells = first.groupBy("cohort", later.alias("months_later")).agg(
        F.count("*").alias("active_clients"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    size = F.first("active_clients").over(Window.partitionBy("cohort").orderBy("months_later"))
    return cells.select("cohort", "months_later", size.alias("cohort_clients"), "active_clients", "orders", "revenue")


def busy_periods(deliveries: DataFrame) -> DataFrame:
    """Unbroken stretches in which a courier has a delivery under way, with how many there were and the most at once.

    ``deliveries``: ``delivery_id`` (unique), ``deliveryman_id, started, ended``.
    Starts and ends are read in order within each courier's day, and what is
    open from earlier days is added from sums per day, so a very busy courier is
    spread over many tasks.
    """
    events = deliveries.select("deliveryman_id", "delivery_id", F.explode(F.array(
        F.struct(F.col("started").alias("time"), F.lit(1).alias("step")), F.struct(F.col("ended").alias("time"), F.lit(-1).alias("step")))).alias("e")).select(
        "deliveryman_id", "delivery_id", "e.*").withColumn("day", F.to_date("time"))
    in_day = Window.partitionBy("deliveryman_id", "day").orderBy("time", "step", "delivery_id")
    earlier = Window.partitionBy("deliveryman_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("deliveryman_id", "day").agg(F.sum("step").alias("steps"), F.max("time").alias("last")).select(
        "deliveryman_id", "day", F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("open"), F.max("last").over(earlier).alias("last"))
    marked = events.join(days, ["deliveryman_id", "day"]).withColumn("under_way", F.col("open") + F.sum("step").over(in_day.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "before", F.coalesce(F.lag("time").over(in_day), "last"))
    starts = (F.col("step") == 1) & (F.col("under_way") == 1) & (F.col("before").isNull() | (F.col("before") < F.col("time")))
    marked = marked.withColumn("start", F.when(starts, F.col("time")))
    carried = marked.groupBy("deliveryman_id", "day").agg(F.max("start").alias("start")).select(
        "deliveryman_id", "day", F.max("start").over(earlier).alias("carried"))
    started = F.coalesce(F.max("start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)), "carried")
    return marked.join(carried, ["deliveryman_id", "day"]).withColumn("started_at", started).groupBy("deliveryman_id", "started_at").agg(
        F.max("time").alias("ended_at"), F.count_if(F.col("step") == 1).alias("deliveries"), F.max("under_way").alias("peak"))
