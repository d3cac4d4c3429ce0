"""Jobs without an SQL statement of their result, checked against brute force or their bounds."""

import datetime as dt

from conftest import rows_of
from tessera.plans import defaults, delivery_jobs as d, loads, messenger_jobs as m
from tessera.sources import sinks


def test_approx_distinct_authors_within_five_percent(spark, small, duck):
    got = {r[0]: r[1] for r in m.approx_distinct_authors_top_groups(spark, small).collect()}
    exact = dict(duck.sql(f"""SELECT msg_group_id, count(DISTINCT msg_from) FROM chats
                              WHERE msg_group_id IN (SELECT msg_group_id FROM ({m.TOP_GROUPS_SQL})) GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for group, n in exact.items():
        assert abs(got[group] - n) <= 0.05 * n


def test_heavy_hitter_groups_meet_their_bounds(spark, small, duck):
    got = {r[0]: r[1] for r in m.approx_group_message_counts(spark, small).collect()}
    counts = dict(duck.sql("SELECT msg_group_id, count(*) FROM chats WHERE msg_group_id IS NOT NULL GROUP BY 1").fetchall())
    total = sum(counts.values())
    assert {g for g, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert not {g for g in got if counts[g] < 0.005 * total}
    assert all(abs(got[g] - counts[g]) <= 0.02 * counts[g] for g in got)


def test_store_watermarks(spark, small, duck):
    marks = dict(tuple(r) for r in loads.store_watermarks(spark, small).collect())
    assert marks["postgres"] == duck.sql("SELECT max(time) FROM change_log").fetchall()[0][0]
    assert marks["mongo"] == d.document_watermark(spark, small).first()[0]


def test_document_delta_staging_appends_changed_documents(spark, small, duck):
    target = sinks.new_run_dir(spark, "documents")
    got = loads.document_delta_staging(spark, small, target, defaults.LOAD_TS, watermark=defaults.DOCUMENT_WATERMARK)
    expected = duck.sql(f"""SELECT *, TIMESTAMP '2025-01-01' AS inserted_at, false AS flag FROM ({d.FLATTEN_ORDERS_SQL})
                            WHERE date_trunc('second', update_time) > TIMESTAMP '2024-07-01 00:00:00'""")
    assert got.columns == expected.columns
    assert rows_of(got.collect()) == rows_of(expected.fetchall())


def test_change_log_delta_staging_keeps_every_version_as_text(spark, small, duck):
    target = sinks.new_run_dir(spark, "log")
    got = loads.change_log_delta_staging(spark, small, target, defaults.LOAD_TS, watermark=defaults.LOG_WATERMARK)
    expected = duck.sql("""
        SELECT json_extract_string("values", '$.payment_id') AS payment_id, json_extract_string("values", '$.client_id') AS client_id,
          json_extract_string("values", '$.dish_id') AS dish_id, json_extract_string("values", '$.dish_amount') AS dish_amount,
          json_extract_string("values", '$.order_id') AS order_id,
          try_cast(json_extract_string("values", '$.order_time') AS TIMESTAMP) AS order_time,
          regexp_extract("values", '"order_sum": ([^,}]+)', 1) AS order_sum, regexp_extract("values", '"tips": ([^,}]+)', 1) AS tips,
          id AS log_id, TIMESTAMP '2025-01-01' AS inserted_at, false AS flag
        FROM change_log WHERE table_name = 'payment' AND time > TIMESTAMP '2024-01-15'""")
    clean = [tuple(None if v == "null" else v for v in r) for r in expected.fetchall()]
    assert rows_of(got.collect()) == rows_of(clean)


def test_rest_refresh_and_pending_batch(spark, small, duck):
    staged = loads.rest_full_refresh(spark, small)
    expected = duck.sql(f"""SELECT order_id, order_date_created, delivery_id, deliveryman_id, delivery_address, delivery_time,
                                   rating::VARCHAR AS rating, tips::VARCHAR AS tips, TIMESTAMP '2025-01-01' AS inserted_at,
                                   false AS flag FROM ({d.READ_DELIVERY_SQL})""")
    assert staged.columns == expected.columns
    assert rows_of(staged.collect()) == rows_of(expected.fetchall())
    assert loads.latest_pending_batch(spark, small).count() == staged.count()


def test_mark_batches_processed_flags_everything_after_a_full_build(spark, small):
    rows = loads.mark_batches_processed(spark, small).collect()
    assert {r["table_name"] for r in rows} == {"api_delivery", "mongo_orders"}
    assert all(r["flag"] for r in rows)
    assert all(r["inserted_at"] == defaults.LOAD_TS for r in rows)


def test_document_delta_without_watermark_fails(spark, small):
    import pytest

    with pytest.raises(ValueError):
        loads.document_delta_staging(spark, small, sinks.new_run_dir(spark, "no_mark"))


def test_default_month_is_the_one_before_as_of(spark, small):
    a = d.courier_income_mart(spark, small, year=None, month=None, as_of=dt.date(2025, 1, 10))
    b = d.courier_income_mart(spark, small, year=2024, month=12)
    assert rows_of(a.collect()) == rows_of(b.collect())
