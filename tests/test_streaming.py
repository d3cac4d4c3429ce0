"""Streaming jobs drained, stopped and restarted: nothing lost, nothing repeated."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.watermarks import DOCUMENT_SOURCE, WatermarkStore
from tessera.sources.tables import read_table
from tessera.streaming import jobs

CHAT_SCHEMA = "msg_id bigint, msg_time string, msg_from bigint, msg_to bigint, text_message string, msg_group_id bigint"


def _chats(spark, rows):
    return spark.createDataFrame(rows, CHAT_SCHEMA)


def test_group_counts_survive_restart_and_cross_batch_copies(spark, tmp_path):
    src, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    first = _chats(spark, [(1, "2024-01-01 00:00:00.1", 10, None, "a", 1), (2, "2024-01-01 00:00:01", 11, None, "b", 1),
                           (3, "2024-01-01 00:00:02", None, None, "c", 2)])
    first.write.parquet(src)
    jobs.count_group_messages(spark, src, first.schema, ck, out)
    # The repeated line for message 2 arrives again in a later file, and a late line for message 4.
    second = _chats(spark, [(2, "2024-01-01 00:00:01", 11, None, "b", 1), (4, "2023-12-31 23:00:00", 10, None, "d", 2)])
    second.write.mode("append").parquet(src)
    jobs.count_group_messages(spark, src, first.schema, ck, out)
    got = {r[0]: (r[1], r[2]) for r in jobs.group_message_counts(spark, out).collect()}
    assert got == {1: (2, 2), 2: (2, 1)}


def test_message_vault_stream_inserts_each_message_once(spark, tmp_path):
    src, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    load_ts = dt.datetime(2025, 1, 1)
    rows = [(1, "2024-01-01 00:00:00.123456789", 10, 20, "hi", None), (2, "2024-01-01 00:00:01", 11, None, "x", 5)]
    _chats(spark, rows).write.parquet(src)
    jobs.feed_message_vault(spark, src, _chats(spark, rows).schema, ck, out, load_ts)
    _chats(spark, rows[:1]).write.mode("append").parquet(src)
    jobs.feed_message_vault(spark, src, _chats(spark, rows).schema, ck, out, load_ts)
    hub = spark.read.parquet(f"{out}/h_chats")
    assert sorted(r["msg_id"] for r in hub.collect()) == [1, 2]
    assert hub.where("msg_id = 1").first()["msg_time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert spark.read.parquet(f"{out}/L_groups").count() == 1


def test_change_log_stream_stages_each_row_once(spark, tmp_path):
    src, ck, out = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    schema = "id bigint, table_name string, time timestamp_ntz, values string"
    a = spark.createDataFrame([(1, "dish", dt.datetime(2024, 1, 2), '{"dish_id": 1, "name": "a", "price": 1.00}')], schema)
    b = spark.createDataFrame([(2, "client", dt.datetime(2024, 1, 1), '{"client_id": 7, "bonus_balance": 10.50}')], schema)
    a.write.parquet(src)
    jobs.stage_change_log(spark, src, a.schema, ck, out)
    b.write.mode("append").parquet(src)
    jobs.stage_change_log(spark, src, a.schema, ck, out)
    jobs.stage_change_log(spark, src, a.schema, ck, out)
    rows = sorted((r[0], r[1]) for r in jobs.staged_log_rows(spark, out).collect())
    assert rows == [(1, "dish"), (2, "client")]
    client = spark.read.parquet(f"{out}/client").first()
    assert str(client["bonus_balance"]) == "10.50"


def test_replayed_batch_overwrites_its_partition(spark, tmp_path):
    out = str(tmp_path / "t")
    df = spark.range(3).withColumn("v", F.lit(1))
    jobs._write_batch(df, out, 7)
    jobs._write_batch(df, out, 7)
    assert spark.read.parquet(out).count() == 3


def test_document_batches_are_not_held_in_memory(spark, small, tmp_path, monkeypatch):
    docs = read_table(spark, small, "order_docs").limit(50)
    docs.write.parquet(f"{tmp_path}/in")
    held = []
    monkeypatch.setattr(type(docs), "persist", lambda df, *_: held.append(df) or df)
    jobs.stage_order_documents(spark, f"{tmp_path}/in", docs.schema, f"{tmp_path}/checkpoint", f"{tmp_path}/staging")
    marks = WatermarkStore(spark, f"{tmp_path}/marks")
    jobs.stage_collection(spark, "orders", f"{tmp_path}/in", docs.schema, f"{tmp_path}/checkpoint2", f"{tmp_path}/collections", marks)
    assert not held
    for path in ("staging", "collections"):
        assert spark.read.parquet(f"{tmp_path}/{path}/orders").count() == 50
    assert marks.get(DOCUMENT_SOURCE) is not None
