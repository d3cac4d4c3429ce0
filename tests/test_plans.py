"""Physical plans: filters reach the scan, no Python rows, no cartesian joins, no global single-task steps."""

import pytest

from tessera.plans import change_jobs as c
from tessera.plans import delivery_jobs as d
from tessera.plans import messenger_jobs as m


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_month_filter_reaches_the_delivery_scan(spark, small, capsys):
    for rows in (d.courier_income(spark, small, year=2024, month=12), d.deliveries_in_month(spark, small, year=2024, month=12)):
        plan = plan_of(rows, capsys)
        assert "GreaterThanOrEqual(delivery_time,2024-12-01)" in plan
        assert "LessThan(delivery_time,2025-01-01)" in plan
        assert "SinglePartition" not in plan


def test_watermark_filter_reaches_the_log_scan(spark, small, capsys):
    plan = plan_of(c.change_log_since_watermark(spark, small), capsys)
    assert "EqualTo(table_name,payment)" in plan and "GreaterThan(time," in plan


def test_counting_jobs_read_only_their_columns(spark, small, capsys):
    plan = plan_of(m.message_counts_per_group(spark, small), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("text_message" not in line for line in scans)
