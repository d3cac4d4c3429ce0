"""Loads repeated or continued on one warehouse."""

import datetime as dt

import pytest

from conftest import rows_of
from tessera.plans import incremental, loads
from tessera.plans.warehouse import Warehouse
from tessera.session import RECOMMENDED_CONF
from tessera.sources import sinks
from tessera.sources.tables import read_table


def _tables(wh):
    out = {t: rows_of(wh.read("dds", t).collect()) for t in ("fact_table", "dim_time")}
    out.update({t: rows_of(wh.read_version("dds", t).collect()) for t in ("dim_orders", "dim_clients", "dim_delivery")})
    out["mart"] = rows_of(wh.read("cdm", "deliveryman_income").collect())
    out["staged"] = rows_of(wh.read("staging", "mongo_statuses").collect())
    return out


def test_full_load_twice_gives_the_same_tables(spark, small):
    target = sinks.new_run_dir(spark, "repeat")
    loads.warehouse_full_load(spark, small, target=target)
    first = _tables(Warehouse(spark, target))
    marks = Warehouse(spark, target).watermarks.current().collect()
    loads.warehouse_full_load(spark, small, target=target)
    assert _tables(Warehouse(spark, target)) == first
    assert sorted(map(tuple, Warehouse(spark, target).watermarks.current().collect())) == sorted(map(tuple, marks))


@pytest.fixture
def recommended(spark):
    """The session with the library's own settings, put back afterwards."""
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_full_load_replaces_earlier_loads_in_the_recommended_session(spark, small, recommended):
    target, day = sinks.new_run_dir(spark, "replace"), lambda n: dt.datetime(2025, 1, n)
    mart = rows_of(loads.warehouse_full_load(spark, small, day(1), target=target).collect())
    wh = Warehouse(spark, target)
    facts, staged = wh.read("dds", "fact_table").count(), wh.read("staging", "mongo_orders").count()
    names = ["change_log", "order_docs", "customer_docs", "restaurant_docs", "courier", "delivery"]
    snapshot = sinks.current_location(spark, wh.path("staging", "api_delivery"))
    again = incremental.incremental_load(wh, {n: read_table(spark, small, n) for n in names}, day(2), 2024, 12)
    assert rows_of(again.collect()) == mart
    assert sinks.current_location(spark, wh.path("staging", "api_delivery")) == snapshot
    assert rows_of(loads.warehouse_full_load(spark, small, day(3), target=target).collect()) == mart
    wh = Warehouse(spark, target)
    assert (wh.read("dds", "fact_table").count(), wh.read("staging", "mongo_orders").count()) == (facts, staged)


def test_deltas_append_and_start_from_the_stored_mark(spark, small):
    target = sinks.new_run_dir(spark, "deltas")
    whole = loads.document_full_staging(spark, small, dt.datetime(2025, 1, 1), target).count()
    with pytest.raises(ValueError, match="already loaded"):
        loads.document_delta_staging(spark, small, target, dt.datetime(2025, 1, 1))
    assert loads.document_delta_staging(spark, small, target, dt.datetime(2025, 1, 2)).count() == 0
    late = loads.document_delta_staging(spark, small, target, dt.datetime(2025, 1, 3), watermark=dt.datetime(2024, 7, 1)).count()
    assert late > 0 and Warehouse(spark, target).read("staging", "mongo_orders").count() == whole + late

    first = loads.change_log_delta_staging(spark, small, target, dt.datetime(2025, 1, 1), watermark=dt.datetime(2024, 1, 15)).count()
    assert first > 0 and loads.change_log_delta_staging(spark, small, target).count() == 0
    new = sinks.new_run_dir(spark, "nothing_new")
    assert loads.change_log_delta_staging(spark, small, new, watermark=dt.datetime(2030, 1, 1)).count() == 0
    assert loads.document_delta_staging(spark, small, new, watermark=dt.datetime(2030, 1, 1)).count() == 0
