"""Each job equals the SQL statement of its result on the smallest bundled tables."""

import pytest

from conftest import assert_same
from tessera.plans import delivery_jobs as d
from tessera.plans import loads as ld
from tessera.plans import messenger_jobs as m


def test_loads_return_their_marts(spark, small, duck):
    assert_same(ld.warehouse_full_load(spark, small), duck, d.COURIER_INCOME_MART_SQL)
    assert_same(ld.messenger_vault_load(spark, small), duck, m.AGE_GROUP_MART_SQL)
    assert_same(ld.star_full_build(spark, small), duck, d.FACT_DELIVERIES_SQL)
    assert_same(ld.csv_staging_load(spark, small), duck, m.CONFORM_CHATS_SQL)
