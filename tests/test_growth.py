"""Work that must stay spread over tasks as tables grow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import vault


@pytest.fixture
def shuffled_joins(spark):
    """Joins as they are made of tables too large to broadcast, with the partitions as dealt."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_messages_without_recipient_and_group_are_spread_over_tasks(spark, shuffled_joins):
    load_ts = dt.datetime(2025, 1, 1)
    people = spark.createDataFrame([(1, "Ann")], "id bigint, name string").selectExpr("*", "date'2000-01-01' date_of_birthday", "'' country", "'' phone", "'' e_mail")
    groups = spark.createDataFrame([(1, 1, "g", None)], "id bigint, owner_id bigint, group_name string, created_date timestamp_ntz")
    chats = spark.range(800).selectExpr("id msg_id", "timestamp_ntz'2024-01-01 00:00:00' msg_time", "id msg_from", "null::bigint msg_to", "'x' text_message", "null::bigint msg_group_id")
    source = {"hub_people": people, "sat_person": people, "hub_groups": groups, "sat_group": groups, "link_group_owner": groups}
    names = [*source, "hub_messages", "sat_message", "link_group_message"]
    archive = vault.message_archive({n: getattr(vault, n)(source.get(n, chats), load_ts) for n in names})
    parts = [r["count"] for r in archive.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 800 and max(parts) < 400
    assert archive.where("recipient_name is not null or group_id is not null").count() == 0
    assert [r["author_name"] for r in archive.where("author_name is not null").collect()] == ["Ann"]
