"""Loads from files as their sources deliver them; all records are made up for the test."""

import json

from tessera.plans import export_loads


def test_exports_are_staged_whole_and_unreadable_records_are_kept_apart(spark, tmp_path):
    files = {
        "restaurant_docs": '{"_id": {"$oid": "r1"}, "name": " Кафе 🍲 ", "menu": [], "update_time": {"$date": {"$numberLong": "1500"}}}\n{"_id": broken\n',
        "customer_docs": '{"name": null, "_id": {"$oid": "c1"}}\n', "order_docs": '{"_id": {"$oid": "o1"}, "final_status": ""}\n',
        "courier": json.dumps([{"_id": "k1", "name": "A\nB"}, {"_id": "k2"}]), "delivery": json.dumps([{"delivery_id": "d1", "rating": 9}]),
        "people": 'name,id\n"He said ""hi"", twice",1\n', "chat_groups": "id,group_name\n5,\n",
        "chats": 'msg_id,text_message\n1,""\n2,\n3,"two\nlines "\n4,more,fields\n',
    }
    for name, text in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part").write_text(text, encoding="utf-8")
    target = str(tmp_path / "staged")
    found = {(r["source"], r["record_key"]): r["content"] for r in export_loads.load_exports(spark, tmp_path.as_uri(), target).collect()}
    assert found == {
        ("restaurant_docs", "r1"): " Кафе 🍲 ", ("customer_docs", "c1"): None, ("order_docs", "o1"): "", ("courier", "k1"): "A\nB",
        ("courier", "k2"): None, ("delivery", "d1"): None, ("people", "1"): 'He said "hi", twice', ("chat_groups", "5"): None,
        ("chats", "1"): "", ("chats", "2"): None, ("chats", "3"): "two\nlines ",
    }
    wh = export_loads.Warehouse(spark, target)
    assert wh.read_version("staging", "delivery").first()["rating"] == 9
    assert wh.read_version("staging", "quarantine_restaurant_docs").count() == wh.read_version("staging", "quarantine_chats").count() == 1


def test_an_array_with_a_record_per_line_is_read_by_several_tasks(spark, tmp_path):
    record = '{"_id": "k%d", "name": "a ],[ {\\n} %d"}'
    for k, lines in enumerate((["[" + record % (0, 0), "," + record % (1, 1)], [", " + record % (2, 2) + "," + record % (3, 3)], [",{\"_id\": 4, \"name\": broken}", "]"])):
        (tmp_path / f"part-{k}").write_text("\n".join(lines), encoding="utf-8")
    read = export_loads.read_array(spark, str(tmp_path), export_loads.RESPONSES["courier"]).cache()
    assert {r["_id"]: r["name"] for r in read.where("_corrupt_record is null").collect()} == {f"k{k}": f"a ],[ {{\n}} {k}" for k in range(4)}
    assert [r[0] for r in read.where("_corrupt_record is not null").select("_corrupt_record").collect()] == ['{"_id": 4, "name": broken}']

    whole = tmp_path / "whole"
    whole.mkdir()
    (whole / "part").write_text(json.dumps([{"_id": "k1", "name": "x"}, {"_id": "k2", "name": None}], indent=2))
    assert {r["_id"]: r["name"] for r in export_loads.read_array(spark, str(whole), export_loads.RESPONSES["courier"]).collect()} == {"k1": "x", "k2": None}
