"""Readers: the REST data source over file URLs and CSV exports with awkward text."""

import json

import pytest

from tessera.operators.messenger import conform_chats
from tessera.operators.rest import stage_delivery
from tessera.sources.rest import RestJsonSource
from tessera.sources.tables import read_csv_text

DELIVERY_FIELDS = ("order_id string, order_date_created string, delivery_id string, deliveryman_id string, "
                   "delivery_address string, delivery_time string, rating string, tips string")


def test_rest_source_reads_each_url_as_a_partition(spark, tmp_path):
    # Made-up delivery records, one resource split over two response files.
    first = [{"delivery_time": "2024-12-01 10:00:00.12345", "order_id": "o1", "delivery_id": "d1", "rating": 9,
              "tips": 100, "deliveryman_id": "c1", "order_date_created": "2024-12-01 09:00:00", "delivery_address": "a"}]
    second = [{"order_id": "o2", "delivery_id": "d2", "deliveryman_id": "c2", "rating": None}]
    urls = []
    for i, records in enumerate((first, second)):
        path = tmp_path / f"page{i}.json"
        path.write_text(json.dumps(records), encoding="utf-8")
        urls.append(path.as_uri())
    spark.dataSource.register(RestJsonSource)
    df = spark.read.format("rest_json").schema(DELIVERY_FIELDS).option("urls", ",".join(urls)).load()
    staged = {r["delivery_id"]: r for r in stage_delivery(df).collect()}
    assert staged["d1"]["rating"] == "9" and staged["d1"]["delivery_time"].microsecond == 123450
    assert staged["d2"]["rating"] is None and staged["d2"]["delivery_time"] is None


def test_rest_source_fails_on_a_bad_response(spark, tmp_path):
    path = tmp_path / "bad.json"
    path.write_text('{"error": "unavailable"}', encoding="utf-8")
    spark.dataSource.register(RestJsonSource)
    df = spark.read.format("rest_json").schema("order_id string").option("urls", path.as_uri()).load()
    with pytest.raises(Exception):
        df.collect()


def test_csv_export_with_quotes_commas_and_lines(spark, tmp_path):
    # Made-up chat lines: a reordered header, quotes, commas, a line break, the word None, a repeated line.
    text = (
        'msg_group_id,msg_id,msg_time,msg_from,msg_to,text_message\n'
        '5,1,2024-01-01 00:00:00.123456789,10,,"hello, ""friend"""\n'
        ',2,2024-01-01 00:00:01.000000000,11,12,"two\nlines"\n'
        '5,3,2024-01-01 00:00:02.5,12,,None\n'
        '5,3,2024-01-01 00:00:02.5,12,,None\n'
    )
    path = tmp_path / "chats.csv"
    path.write_text(text, encoding="utf-8")
    typed, bad = conform_chats(read_csv_text(spark, str(path)))
    rows = {r["msg_id"]: r for r in typed.collect()}
    assert typed.columns == ["msg_id", "msg_time", "msg_from", "msg_to", "text_message", "msg_group_id"]
    assert rows[1]["text_message"] == 'hello, "friend"' and rows[1]["msg_group_id"] == 5
    assert rows[2]["text_message"] == "two\nlines" and rows[2]["msg_group_id"] is None
    assert rows[3]["text_message"] == "None" and len(rows) == 3
    assert bad.count() == 0


def test_failed_refresh_leaves_old_staging(spark, tmp_path):
    import datetime as dt

    from tessera.plans.warehouse import Warehouse, stage_rest

    wh = Warehouse(spark, str(tmp_path / "wh"))
    good = spark.createDataFrame([("o1", "2024-01-01 00:00:00", "d1", "c1", "a", None, 5, 1)],
                                 "order_id string, order_date_created string, delivery_id string, deliveryman_id string, "
                                 "delivery_address string, delivery_time string, rating int, tips int")
    courier = spark.createDataFrame([("c1", "Ann")], "_id string, name string")
    stage_rest(wh, good, courier, dt.datetime(2025, 1, 1))
    bad_path = tmp_path / "bad.json"
    bad_path.write_text('{"error": "unavailable"}', encoding="utf-8")
    spark.dataSource.register(RestJsonSource)
    broken = spark.read.format("rest_json").schema(DELIVERY_FIELDS).option("urls", bad_path.as_uri()).load()
    with pytest.raises(Exception):
        stage_rest(wh, broken, courier, dt.datetime(2025, 2, 1))
    fresh = Warehouse(spark, wh.root)
    assert [r["delivery_id"] for r in fresh.read_version("staging", "api_delivery").collect()] == ["d1"]
    assert fresh.read_version("staging", "api_deliveryman").first()["inserted_at"] == dt.datetime(2025, 1, 1)
