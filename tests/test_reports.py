"""Reports on hand-built rows with stated results."""

import datetime as dt
import json
from decimal import Decimal

from tessera.operators import changes, sales

DAY = lambda day, hour=0: dt.datetime(2024, 3, day, hour)


def _log(spark, rows):
    """Made-up log rows: id, table, time, image."""
    return spark.createDataFrame([(i, t, at, json.dumps(v)) for i, t, at, v in rows], "id long, table_name string, time timestamp_ntz, values string")


def test_payments_count_under_the_category_of_their_moment(spark):
    log = _log(spark, [
        (1, "client", DAY(1), {"client_id": 7, "category_id": 1}), (2, "client", DAY(5, 12), {"client_id": 7, "category_id": 2}),
        (3, "client", DAY(5, 12), {"client_id": 7, "category_id": 3}), (4, "client", DAY(8), {"client_id": 7, "category_id": None}),
        (5, "client", DAY(2), {"client_id": None, "category_id": 9})])
    times = [dt.datetime(2024, 2, 1), DAY(1), DAY(5, 11), DAY(5, 12), DAY(6), DAY(9)]
    payments = spark.createDataFrame([(7, t) for t in times] + [(None, DAY(6)), (8, DAY(6))], "client_id long, order_time timestamp_ntz")
    found = sales.with_client_category(payments, log).collect()
    assert len(found) == 8
    assert [r["category_id"] for r in sorted((r for r in found if r["client_id"] == 7), key=lambda r: r["order_time"])] == [None, 1, 1, 3, 3, None]
    assert {r["category_id"] for r in found if r["client_id"] != 7} == {None}


def test_stays_end_at_the_next_status_and_unreadable_times_are_not_skipped_over(spark):
    docs = spark.createDataFrame(
        [((("r",),), [("closed", "2024-03-01 10:30:00", None), ("cooking", "soon", None), ("paid", "2024-03-01 10:10:00", None),
                      ("open", None, "2024-03-01 10:00:00")]), (None, []), (None, None)],
        "restaurant struct<id: struct<`$oid`: string>>, statuses array<struct<status: string, time: string, order_date: string>>")
    assert [tuple(r) for r in sales.order_stage_times(docs).collect()] == [("r", "open", 1, 600.0, 600)]


def test_deleted_keys_leave_an_upserted_snapshot_unless_changed_later(spark):
    dish = "dish_id long, name string, price decimal(10,2)"
    log = _log(spark, [(i, "dish", DAY(i), {"dish_id": i, "name": "soup", "price": 2.5}) for i in (1, 2, 3)])
    source = spark.createDataFrame([(1, "soup", Decimal("2.50")), (3, "stew", Decimal("2.50")), (4, None, None)], dish)
    found = changes.compare_with_log(source, log, "dish")
    assert sorted((r["row_key"], r["finding"], r["last_change"]) for r in found.collect()) == [
        (2, "deleted", DAY(2)), (3, "different", DAY(3)), (4, "unlogged", None)]
    deleted = found.where("finding = 'deleted'")
    old = spark.createDataFrame([(1, "soup", None), (2, "soup", None)], dish)
    assert sorted(r["dish_id"] for r in changes.upsert(old, changes.decode(log, "dish"), "dish_id", deleted).collect()) == [1, 3]
    again = log.unionByName(_log(spark, [(9, "dish", DAY(9), {"dish_id": 2, "name": "new"})]))
    assert sorted(r["dish_id"] for r in changes.upsert(old, changes.decode(again, "dish"), "dish_id", deleted).collect()) == [1, 2, 3]
