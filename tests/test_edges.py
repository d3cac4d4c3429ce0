"""Edge cases on small hand-built rows."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_key
from tessera.functions.money import age_band, courier_income
from tessera.functions.text import read_date, read_timestamp, timestamp_text
from tessera.operators import batches, changes, documents, marts, watermarks
from tessera.operators.keys import dense_ids
from tessera.operators.messenger import conform_chats, conform_people
from tessera.plans import messenger_jobs
from tessera.sources import sinks


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_hash_key_parity_and_collisions(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (None, 5)], "a bigint, b bigint")
    got = [r[0] for r in df.select(hash_key(df, "a", "b")).collect()]
    assert got == [sha("123"), sha("123"), sha("None5")]
    sep = [r[0] for r in df.select(hash_key(df, "a", "b", sep="|")).collect()]
    assert sep[0] != sep[1]


def test_timestamp_text_drops_zero_fraction(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 3, 4, 5),), (dt.datetime(2024, 1, 2, 3, 4, 5, 120),)], "t timestamp_ntz"
    )
    assert [r[0] for r in df.select(timestamp_text("t")).collect()] == ["2024-01-02 03:04:05", "2024-01-02 03:04:05.000120"]


def test_read_timestamp_shapes(spark):
    rows = [("2024-11-28 16:26:32.01970",), ("2024-02-30 10:00:00",), ("2024-01-01",), ("unknown",), (None,),
            ("2023-01-10 03:15:41.499873296",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(read_timestamp("s")).collect()]
    assert got[:5] == [dt.datetime(2024, 11, 28, 16, 26, 32, 19700), None, None, None, None]
    assert got[5] is None
    cut = df.select(read_timestamp("s", 9)).collect()[5][0]
    assert cut == dt.datetime(2023, 1, 10, 3, 15, 41, 499873)


def test_read_date_rejects_bad_dates(spark):
    # Made-up birth dates in the shapes a dirty export holds.
    df = spark.createDataFrame([("1990-13-45",), ("unknown",), ("31.02.1990",), ("",), ("2030-05-01",)], "s string")
    assert [r[0] for r in df.select(read_date("s")).collect()] == [None, None, None, None, dt.date(2030, 5, 1)]


@pytest.mark.parametrize(
    "total,ratings,expected",
    [
        (10000, [7, 8, 9], Decimal("500.00")),        # mean 8 -> base share
        (1000, [7, 8], Decimal("400.00")),            # mean 7.5 -> floor
        (10000, [7, 9], Decimal("500.00")),           # mean exactly 8
        (20000, [10, 10], Decimal("1000.00")),        # top tier, capped
        (5000, [10], Decimal("500.00")),              # top tier under the cap
        (9000, [], Decimal("450.00")),                # no rating -> base share
        (9999, [9, 10, 10, 10, 10, 10, 10, 10, 10, 10], Decimal("499.95")),  # mean 9.9
    ],
)
def test_courier_income_tiers(spark, total, ratings, expected):
    df = spark.createDataFrame([(Decimal(total), sum(ratings), len(ratings))], "s decimal(38,0), rs long, rc long")
    got = df.select(F.round(courier_income(F.col("s"), F.col("rs"), F.col("rc")), 2).cast("decimal(18,2)")).first()[0]
    assert got == expected


def test_mart_rounds_mean_half_up(spark):
    # Ratings 8, 8, 9 give 8.333...; 8 and 9 give 8.5; both checked after rounding.
    detail = spark.createDataFrame(
        [("d1", "c1", "A", "o1", 100, 8, 1, dt.datetime(2024, 12, 1)),
         ("d2", "c1", "A", "o2", 100, 8, None, dt.datetime(2024, 12, 31, 23, 59, 59, 999999)),
         ("d3", "c1", "A", "o3", None, 9, 2, dt.datetime(2024, 12, 15)),
         ("d4", "c1", "A", "o4", 100, 9, 2, dt.datetime(2025, 1, 1))],
        "delivery_id string, deliveryman_id string, deliveryman_name string, order_id string, cost bigint, rating int, tips int, delivery_time timestamp_ntz",
    )
    row = marts.courier_income_mart(detail, 2024, 12).first()
    assert row["orders_amount"] == 3
    assert row["orders_total_cost"] == Decimal("200.00")
    assert row["rating"] == Decimal("8.33")
    assert row["deliveryman_order_income"] == Decimal("10.00")
    assert row["tips"] == Decimal("3.00")
    assert marts.previous_month(dt.date(2025, 1, 15)) == (2024, 12)


def test_age_band_edges(spark):
    ages = [17, 18, 25, 26, 35, 36, 45, 46, 60, 61, -3, None]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    got = [r[0] for r in df.select(age_band(F.col("a"))).collect()]
    assert got == ["0-17", "18-25", "18-25", "26-35", "26-35", "36-45", "36-45", "46-60", "46-60", "61+", "61+", "61+"]


ORDER_SCHEMA = (
    "_id struct<`$oid`: string>, client struct<id: struct<`$oid`: string>>, "
    "statuses array<struct<status: string, time: string, order_date: string>>, cost bigint, "
    "update_time struct<`$date`: struct<`$numberLong`: string>>"
)


def test_flatten_and_explode_documents(spark):
    rows = [
        ({"$oid": "a"}, {"id": {"$oid": "c1"}}, [("OPEN", None, "2024-01-01 10:00:00"), ("DONE", "2024-01-01 11:00:00", None)], 5, {"$date": {"$numberLong": "1000"}}),
        ({"$oid": "b"}, None, [], None, {"$date": {"$numberLong": "1500"}}),
        ({"$oid": "c"}, {"id": {"$oid": "c2"}}, None, 7, None),
    ]
    docs = spark.createDataFrame(rows, ORDER_SCHEMA)
    flat = {r["_id"]: r for r in documents.flatten_documents(docs).collect()}
    assert flat["a"]["client"] == "c1" and flat["a"]["statuses"] == "a" and flat["a"]["cost"] == "5"
    assert flat["b"]["client"] is None and flat["b"]["statuses"] == "b" and flat["b"]["cost"] is None
    assert flat["c"]["statuses"] is None and flat["c"]["update_time"] is None
    assert flat["a"]["update_time"] == dt.datetime(1970, 1, 1, 0, 0, 1)
    children = documents.explode_statuses(docs).orderBy("statuses_id", "pos").collect()
    assert [(r["statuses_id"], r["pos"], r["time"]) for r in children] == [
        ("a", 1, "2024-01-01 10:00:00"), ("a", 2, "2024-01-01 11:00:00")]
    assert documents.explode_statuses(docs).columns == ["statuses_id", "pos", "status", "time"]


def test_changed_since_skips_same_second(spark):
    rows = [({"$oid": "a"}, None, None, None, {"$date": {"$numberLong": str(ms)}}) for ms in (999, 1000, 1999, 2000)]
    docs = spark.createDataFrame(rows, ORDER_SCHEMA)
    changed = documents.changed_since(docs, dt.datetime(1970, 1, 1, 0, 0, 1))
    assert changed.count() == 1
    with pytest.raises(ValueError):
        documents.changed_since(docs, None)
    mark = watermarks.document_watermark(docs).first()[0]
    assert mark == watermarks.DOCUMENT_FLOOR


def test_decode_by_key_name(spark):
    log = spark.createDataFrame(
        [(1, "dish", dt.datetime(2024, 1, 1), '{"price": 10.50, "name": "x", "dish_id": 3, "extra": 1}'),
         (2, "dish", dt.datetime(2024, 1, 2), '{"dish_id": 3, "name": null}'),
         (3, "Dish", dt.datetime(2024, 1, 3), '{"dish_id": 4}')],
        "id bigint, table_name string, time timestamp_ntz, values string",
    )
    rows = changes.decode(log, "dish").orderBy("log_id").collect()
    assert [(r["log_id"], r["dish_id"], r["name"], r["price"]) for r in rows] == [
        (1, 3, "x", Decimal("10.50")), (2, 3, None, None)]
    state = changes.current_state(log, "dish").first()
    assert state["versions"] == 2 and state["last_change"] == dt.datetime(2024, 1, 2)


def test_upsert_and_capture(spark):
    schema = "payment_id bigint, tips decimal(10,2)"
    snapshot = spark.createDataFrame([(1, Decimal("1.00")), (2, None)], schema)
    chg = spark.createDataFrame(
        [(1, Decimal("5.00"), dt.datetime(2024, 1, 1), 10), (1, Decimal("6.00"), dt.datetime(2024, 1, 1), 11),
         (3, Decimal("7.00"), dt.datetime(2024, 1, 2), 12), (None, Decimal("9.00"), dt.datetime(2024, 1, 3), 13)],
        schema + ", time timestamp_ntz, log_id bigint",
    )
    merged = {r[0]: r[1] for r in changes.upsert(snapshot, chg, "payment_id").collect()}
    assert merged == {1: Decimal("6.00"), 2: None, 3: Decimal("7.00")}
    new = spark.createDataFrame([(1, Decimal("1.00")), (2, None), (4, Decimal("2.00"))], schema)
    old = spark.createDataFrame([(1, Decimal("1.00")), (2, Decimal("0.00")), (9, None)], schema)
    kinds = {r[0]: r[2] for r in changes.capture(new, old, "payment_id").collect()}
    assert kinds == {2: "update", 4: "insert"}


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select(F.format_string("k%05d", (F.col("id") * 7919) % 500).alias("k"))
    one = {r["k"]: r["id"] for r in dense_ids(df.repartition(1), ["k"], start=10).collect()}
    many = {r["k"]: r["id"] for r in dense_ids(df.repartition(13), ["k"], start=10, num_ranges=5).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(11, 511))


def test_latest_batch_and_flags(spark, tmp_path):
    staged = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), False), ("b", dt.datetime(2024, 1, 2), False), ("c", dt.datetime(2024, 1, 2), True)],
        "k string, inserted_at timestamp_ntz, flag boolean",
    )
    assert [r["k"] for r in batches.latest_batch(staged).collect()] == ["b"]
    ledger = batches.BatchLedger(spark, str(tmp_path / "ledger"))
    ledger.mark("t", staged.where("k = 'a'"))
    assert [tuple(r) for r in ledger.read().collect()] == [("t", dt.datetime(2024, 1, 1))]


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert sinks.current_location(spark, str(tmp_path / "none")) is None
    sinks.write_version(spark, spark.range(3), str(tmp_path / "t"))
    pointer = next((tmp_path / "t" / sinks.POINTER).glob("part-*"))
    for checksum in pointer.parent.glob(".*.crc"):
        checksum.unlink()
    pointer.write_bytes(b"broken")
    with pytest.raises(Exception, match="(?i)parquet"):
        sinks.current_location(spark, str(tmp_path / "t"))


def test_conform_quarantines_unreadable_values(spark):
    # Made-up people rows with a bad birth date and a reordered header.
    raw = spark.createDataFrame(
        [("x@y", "1", "Ann", "2023-01-01", "C", "1990-13-45", "+1"), ("z@y", "2", " Bob ", "2023-01-01 10:00:00", "C", None, "+2")],
        "e_mail string, id string, name string, registration_date string, country string, date_of_birthday string, phone string",
    )
    typed, bad = conform_people(raw)
    assert typed.columns[0] == "id" and typed.columns[-1] == "e_mail"
    rows = {r["id"]: r for r in typed.collect()}
    assert rows[1]["date_of_birthday"] is None and rows[2]["name"] == " Bob "
    assert [r["id"] for r in bad.collect()] == ["1"]
    chats = spark.createDataFrame([(1, "t", 1, None, "a", 5), (1, "t", 1, None, "a", 5)],
                                  "msg_id bigint, msg_time string, msg_from bigint, msg_to bigint, text_message string, msg_group_id bigint")
    typed_chats, bad_chats = conform_chats(chats)
    assert typed_chats.count() == 1 and bad_chats.count() == 1


def test_top_groups_tie_breaks_by_hash(spark):
    rows = [(i, g) for g in range(1, 8) for i in range(g * 100, g * 100 + (3 if g > 2 else 5))]
    chats = spark.createDataFrame(rows, "msg_id bigint, msg_group_id bigint")
    top = marts.top_groups(chats).orderBy("rank").collect()
    assert [r["msg_group_id"] for r in top[:2]] == sorted([1, 2], key=lambda g: sha(str(g)))
    tied = sorted(range(3, 8), key=lambda g: sha(str(g)))[:3]
    assert [r["msg_group_id"] for r in top[2:]] == tied
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]


def test_json_map_totals(spark):
    texts = spark.createDataFrame([("a", '{"1": 301.27, "2": 433.21, "3": 502.22}'), ("b", "{}")], "_id string, amounts string")
    got = {r[0]: r[1] for r in marts.json_map_totals(texts).collect()}
    assert got == {"a": Decimal("1236.70"), "b": Decimal("0.00")}


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)),
                          st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)))),
                min_size=1, max_size=8))
def test_hash_key_matches_python_text(spark, rows):
    df = spark.createDataFrame(rows, "a bigint, t timestamp_ntz")
    got = [r[0] for r in df.select(hash_key(df, "a", "t")).collect()]
    want = [sha(("None" if a is None else str(a)) + ("None" if t is None else str(t))) for a, t in rows]
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 10**9), st.lists(st.integers(1, 10), max_size=30))
def test_courier_income_matches_brute_force(spark, total, ratings):
    df = spark.createDataFrame([(Decimal(total), sum(ratings), len(ratings))], "s decimal(38,0), rs long, rc long")
    got = df.select(F.round(courier_income(F.col("s"), F.col("rs"), F.col("rc")), 2).cast("decimal(18,2)")).first()[0]
    s = Decimal(total)
    if ratings and Decimal(sum(ratings)) / len(ratings) < 8:
        want = max(s * Decimal("0.05"), Decimal(400))
    elif ratings and Decimal(sum(ratings)) / len(ratings) >= 10:
        want = min(s * Decimal("0.10"), Decimal(1000))
    else:
        want = s * Decimal("0.05")
    assert got == want.quantize(Decimal("0.01"))


def test_decoding_captured_images_gives_the_rows_back(spark, small):
    from tessera.sources.tables import read_table

    payment = read_table(spark, small, "payment")
    old = payment.where("payment_id % 3 = 0")
    captured = changes.capture(payment, old, "payment_id").drop("change_kind")
    images = changes.to_log_images(captured, "payment")
    log = images.select(F.monotonically_increasing_id().alias("id"), "table_name",
                        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("time"), "values")
    decoded = changes.decode(log, "payment").drop("log_id", "time")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, captured.collect()))
    assert captured.count() == payment.count() - old.count()


def test_typed_staging_writes_its_quarantine(spark, tmp_path):
    # Made-up people rows, one with a birth date that cannot be read.
    rows = [(1, "Ann", "2023-01-01", "C", "1990-13-45", "+1", "x@y"), (2, "Bob", "2023-01-01", "C", "1990-01-05", "+2", "z@y")]
    spark.createDataFrame(rows, "id long, name string, registration_date string, country string, date_of_birthday string, phone string, e_mail string"
                          ).write.parquet(str(tmp_path / "people.parquet"))
    typed = messenger_jobs.conform_people(spark, str(tmp_path), target=str(tmp_path / "out"))
    assert typed.count() == 2
    assert "1990-13-45" in str(spark.read.parquet(str(tmp_path / "out/quarantine/people")).collect())
