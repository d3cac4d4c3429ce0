"""Later deliveries of the same sources, undeclared collections, refused loads and streamed marks. Small rows are made up for the tests."""

import datetime as dt
import json

import pytest

from conftest import rows_of
from tessera.operators import sales, star
from tessera.operators.watermarks import DOCUMENT_FLOOR, DOCUMENT_SOURCE, LOG_SOURCE, WatermarkStore
from tessera.plans import constraint_jobs, incremental, loads
from tessera.plans.export_loads import load_collections
from tessera.plans.warehouse import Warehouse
from tessera.sources import sinks
from tessera.sources.tables import read_table
from tessera.streaming import jobs

DAY = lambda n: dt.datetime(2025, 1, n)


def test_deliveries_ordered_before_the_time_dimension_begins_have_facts(spark):
    staged = spark.createDataFrame(
        [("d1", "o", "c", dt.datetime(2021, 5, 1)), ("d2", "o", "c", dt.datetime(2024, 5, 1)), ("d3", "o", "c", None)],
        "delivery_id string, order_id string, deliveryman_id string, order_date_created timestamp_ntz")
    orders = spark.createDataFrame([("o", "client", "restaurant")], "_id string, client string, restaurant string")
    times = star.order_times(staged)
    facts = star.fact_rows(staged, orders, times).collect()
    assert {r["delivery_id"] for r in facts} == {"d1", "d2"} and len({r["date_id"] for r in facts}) == 2
    assert [(r["id"], r["year"]) for r in star.dim_time(staged).collect()] == [(1, 2024)]
    later = staged.where("delivery_id = 'd1'")
    assert [r["year"] for r in star.dim_time_append(star.dim_time(staged), later).collect()] == [2021]


def _everything(wh):
    """Rows of every staging and star table, without the time of the mart's run."""
    tables = {t: wh.read("staging", t) for t in ("mongo_orders", "mongo_clients", "mongo_restaurants", "mongo_statuses", "mongo_menu")}
    tables |= {t: wh.read("dds", t) for t in ("fact_table", "dim_time", "time_marks")}
    tables |= {t: wh.read_version("dds", t) for t in ("dim_orders", "dim_clients", "dim_restaurants", "dim_delivery", "dim_deliveryman")}
    return {t: rows_of(df.collect()) for t, df in tables.items()}


def test_a_second_incremental_run_with_nothing_new_changes_no_table(spark, small):
    target = sinks.new_run_dir(spark, "nothing_new")
    loads.warehouse_full_load(spark, small, DAY(1), target=target)
    names = ["change_log", "order_docs", "customer_docs", "restaurant_docs", "courier", "delivery"]
    sources = {n: read_table(spark, small, n) for n in names}
    # Undated documents: one the full load has not seen, and one of its own in another version.
    first = sources["customer_docs"].limit(2).selectExpr("* EXCEPT (update_time, name)", "CAST(NULL AS struct<`$date`: struct<`$numberLong`: string>>) AS update_time", "'new' AS name")
    sources["customer_docs"] = sources["customer_docs"].unionByName(first)
    staged = Warehouse(spark, target).read("staging", "mongo_clients").count()
    incremental.incremental_load(Warehouse(spark, target), sources, DAY(2), 2024, 12)
    before = _everything(Warehouse(spark, target))
    assert len(before["mongo_clients"]) == staged + 2
    incremental.incremental_load(Warehouse(spark, target), sources, DAY(3), 2024, 12)
    assert _everything(Warehouse(spark, target)) == before


def test_later_messenger_files_add_only_what_is_new(spark, small, tmp_path):
    target = sinks.new_run_dir(spark, "vault")
    for name in ("people", "chat_groups", "chats"):
        rows = read_table(spark, small, name)
        (rows.where("msg_id % 3 = 0") if name == "chats" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    loads.messenger_vault_load(spark, str(tmp_path), DAY(1), target=target)
    part = {t: spark.read.parquet(f"{target}/dds/{t}").count() for t in loads.VAULT_TABLES.values()}
    counts = {r["table_name"]: r for r in loads.messenger_vault_delivery(spark, small, target, DAY(2)).collect()}
    whole = sinks.new_run_dir(spark, "vault")
    loads.messenger_vault_load(spark, small, DAY(5), target=whole)
    for job, table in loads.VAULT_TABLES.items():
        content = lambda root, table=table: rows_of(spark.read.parquet(f"{root}/dds/{table}").drop("load_date", sinks.BATCH_PARTITION).collect())
        assert content(target) == content(whole)
        assert counts[job]["row_count"] - counts[job]["new_rows"] == part[table]
    # The same files again, under their own load time and under a new one.
    assert rows_of(loads.messenger_vault_delivery(spark, small, target, DAY(2)).collect()) == rows_of(counts.values())
    assert not any(r["new_rows"] for r in loads.messenger_vault_delivery(spark, small, target, DAY(3)).collect())


def test_every_array_of_undeclared_documents_gets_a_child_table(spark, tmp_path):
    docs = [{"_id": {"$oid": "a"}, "tags": ["x", None, "y"], "parts": [{"b": 1, "a": "ä"}, {"Z": {"$oid": "q"}, "n": None}, {}], "note": "t"},
            {"_id": {"$oid": "b"}, "tags": [], "parts": None}, {"_id": {"$oid": "c"}, "late": [{"only": 2.5}]}]
    (tmp_path / "things").mkdir()
    (tmp_path / "things" / "1.json").write_text("\n".join(map(json.dumps, docs)))
    target = str(tmp_path / "warehouse")
    rows = {tuple(r)[1:] for r in load_collections(spark, {"things": str(tmp_path / "things")}, DAY(1), target).collect()}
    assert rows == {("tags", "a", 1, "value=x"), ("tags", "a", 2, ""), ("tags", "a", 3, "value=y"), ("parts", "a", 1, "a=ä; b=1"),
                    ("parts", "a", 2, "Z=q"), ("parts", "a", 3, ""), ("late", "c", 1, "only=2.5")}
    parents = {r["_id"]: r for r in Warehouse(spark, target).read("staging", "mongo_things").collect()}
    assert (parents["a"]["parts"], parents["b"]["parts"], parents["b"]["tags"], parents["a"]["note"]) == ("a", None, "b", "t")


def test_a_load_that_breaks_a_rule_leaves_the_old_table(spark, tmp_path):
    make = lambda *rows: spark.createDataFrame(list(rows), "id string, name string")
    path, table = str(tmp_path / "couriers"), "dim_deliveryman"
    assert constraint_jobs.replace_if_sound(spark, table, make(("a", "A"), ("b", "")), path) == (2, 0)
    for bad, broken in ((make(("c", None), ("d", "D")), 1), (make((None, "C")), 1), (make(("e", "E"), ("e", "F"), ("g", "G")), 2)):
        assert constraint_jobs.replace_if_sound(spark, table, bad, path)[1] == broken
        assert {r["id"] for r in sinks.read_version(spark, path).collect()} == {"a", "b"}
    assert constraint_jobs.replace_if_sound(spark, table, make(), path) == (0, 0)
    assert sinks.read_version(spark, path).count() == 0


def test_the_streamed_document_mark_follows_staged_batches_and_never_moves_back(spark, small, tmp_path, monkeypatch):
    marks, staging, source = WatermarkStore(spark, str(tmp_path / "marks")), str(tmp_path / "staging"), str(tmp_path / "in")
    marks.set(LOG_SOURCE, DAY(9))
    assert jobs.streamed_documents(spark, staging, marks).first()["watermark"] == DOCUMENT_FLOOR
    docs = read_table(spark, small, "customer_docs")
    late, early = docs.where("update_time.`$date`.`$numberLong` >= '1720000000000'"), docs.where("update_time.`$date`.`$numberLong` < '1720000000000' OR update_time IS NULL")
    drain = lambda: jobs.stage_collection(spark, "clients", source, docs.schema, str(tmp_path / "checkpoint"), staging, marks)
    late.write.parquet(source)
    with monkeypatch.context() as broken:
        broken.setattr(jobs, "loaded_document_watermark", lambda batch: 1 / 0)
        with pytest.raises(Exception, match="division"):
            drain()
    assert marks.get(DOCUMENT_SOURCE) is None
    drain()
    mark = marks.get(DOCUMENT_SOURCE)
    early.write.mode("append").parquet(source)
    drain()
    row = jobs.streamed_documents(spark, staging, marks).first()
    assert (row["source"], row["watermark"], row["documents"]) == (DOCUMENT_SOURCE, mark, docs.select("_id").distinct().count())
    assert marks.get(LOG_SOURCE) == DAY(9)


def test_busy_periods_across_days_and_touching_deliveries(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [("1", "c", at(1, 10), at(1, 12)), ("2", "c", at(1, 12), at(1, 13)), ("3", "c", at(1, 23), at(4, 1)), ("4", "c", at(2, 5), at(2, 6)),
            ("5", "c", at(3, 5), at(3, 6)), ("6", "c", at(4, 1), at(4, 2)), ("7", "c", at(4, 3), at(4, 4))]
    found = sales.busy_periods(spark.createDataFrame(rows, "delivery_id string, deliveryman_id string, started timestamp_ntz, ended timestamp_ntz"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (at(1, 10), at(1, 13), 2, 1), (at(1, 23), at(4, 2), 4, 2), (at(4, 3), at(4, 4), 1, 1)]
