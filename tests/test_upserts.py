"""Upserts into versioned tables."""

from conftest import rows_of
from tessera.plans import incremental
from tessera.plans.warehouse import Warehouse
from tessera.sources import sinks


def test_an_upsert_writes_only_the_pending_rows(spark, monkeypatch):
    monkeypatch.setattr(sinks, "MOST_UPSERTS", 3)
    wh = Warehouse(spark, sinks.new_run_dir(spark, "upserts"))
    rows = lambda *r: spark.createDataFrame(r, "k string, v int")
    incremental.upsert_dimension(wh, "d", rows(("a", 1), ("b", 1), (None, 1)), "k")
    incremental.upsert_dimension(wh, "d", rows(("b", 2), ("c", 2), (None, 2)), "k")
    incremental.upsert_dimension(wh, "d", rows(("c", 3)), "k")
    expected = rows_of([("a", 1), ("b", 2), ("c", 3), (None, 1), (None, 2)])
    written = [spark.read.parquet(p["location"]).count() for p in wh.parts("dds", "d")]
    assert written == [3, 3, 1]
    assert rows_of(wh.read_version("dds", "d").collect()) == rows_of(Warehouse(spark, wh.root).read_version("dds", "d").collect()) == expected
    incremental.upsert_dimension(wh, "d", rows(("c", 4)), "k")
    assert len(wh.parts("dds", "d")) == 1 and wh.read_version("dds", "d").count() == 5
