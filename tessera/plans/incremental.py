"""Incremental loads of the delivery warehouse.

An incremental run stages only what changed since the stored watermarks (REST
resources arrive whole every time), then applies every pending staging batch
to the star: dimensions are upserted by key, the courier and delivery
dimensions are replaced only when a new snapshot arrived, new order times get
time rows, and pending deliveries become facts once their order is known, in
this batch or any earlier one. Facts already present are never repeated. The
mart is then rebuilt whole and the watermarks advanced to the largest time
actually loaded.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import bdate
from tessera.operators import batches, changes, star, watermarks
from tessera.plans.warehouse import COLLECTIONS, Warehouse, build_mart, stage_documents, stage_log, stage_rest, without_staged_undated
from tessera.sources import sinks


def _latest_by_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    return changes.latest_versions(df, key, order, [c for c in df.columns if c != key]).select(*df.columns)


def upsert_dimension(wh: Warehouse, table: str, pending_rows: DataFrame, key: str) -> None:
    """Replace rows of dimension ``table`` by pending rows with the same key, append new keys; only pending rows are written."""
    wh.upsert(pending_rows.dropDuplicates([key]), "dds", table, key)


def replace_dimension(wh: Warehouse, table: str, pending_rows: DataFrame) -> bool:
    """Replace dimension ``table`` by ``pending_rows`` when there are any; otherwise leave it as it is."""
    if pending_rows.limit(1).count() == 0:
        return False
    wh.write_version(pending_rows, "dds", table)
    return True


STAR_STAGING = ("mongo_clients", "mongo_restaurants", "mongo_orders", "api_delivery", "api_deliveryman")


def pending_batches(wh: Warehouse) -> dict[str, list]:
    """Load times of the unprocessed batches of each staging table that has any, in one job."""
    rows = reduce(DataFrame.unionByName, [batches.pending(wh.staged(t)).select(F.lit(t).alias("table_name"), "inserted_at") for t in STAR_STAGING])
    found: dict[str, list] = {}
    for r in rows.distinct().collect():
        found.setdefault(r["table_name"], []).append(r["inserted_at"])
    return found


def _batch_key(newest) -> str:
    """Partition value of the star rows added by a step: its newest pending load time."""
    return newest.strftime("%Y%m%dT%H%M%S%f")


def _others(wh: Warehouse, table: str, key: str) -> DataFrame | None:
    """Rows of an append-only star table outside this step's own partition (so a retry is safe)."""
    if not wh.exists("dds", table):
        return None
    df = wh.spark.read.parquet(wh.path("dds", table))
    return df.where(F.col(sinks.BATCH_PARTITION) != key).drop(sinks.BATCH_PARTITION)


def apply_pending(wh: Warehouse, delivery_mode: str = "replace", pending: dict[str, list] | None = None) -> bool:
    """Apply all pending staging batches to the star; returns whether anything was pending.

    ``delivery_mode='replace'`` treats pending delivery rows as a new full
    snapshot (REST); ``'append'`` upserts them into the delivery dimension.
    Time rows and facts are appended into a partition named after the step's
    newest batch; a repeated step replaces that partition and ignores it when
    looking for rows already present. ``pending`` are the result of
    :func:`pending_batches`, where the caller has it.
    """
    pending = pending_batches(wh) if pending is None else pending
    if not pending:
        return False
    pend = {t: batches.pending(wh.staged(t)) for t in pending}
    key = _batch_key(max(t for times in pending.values() for t in times))
    deliveries = pend.get("api_delivery")

    def newest(df: DataFrame) -> DataFrame:
        return _latest_by_key(df.withColumn("_t", F.col("update_time")), "_id", ["_t", "inserted_at"]).drop("_t")

    steps = [
        lambda table=table, build=build, staging=staging, dim_key=dim_key: upsert_dimension(wh, table, build(newest(pend[staging])), dim_key)
        for table, build, staging, dim_key in (
            ("dim_clients", star.dim_clients, "mongo_clients", "client_id"),
            ("dim_restaurants", star.dim_restaurants, "mongo_restaurants", "restaurant_id"),
            ("dim_orders", star.dim_orders, "mongo_orders", "order_id"))
        if staging in pend]
    if "api_deliveryman" in pend:
        steps.append(lambda: wh.write_version(star.dim_deliveryman(pend["api_deliveryman"]), "dds", "dim_deliveryman"))
    if deliveries is not None and delivery_mode == "replace":
        steps.append(lambda: wh.write_version(star.dim_delivery(deliveries), "dds", "dim_delivery"))
    elif deliveries is not None:
        steps.append(lambda: upsert_dimension(wh, "dim_delivery", star.dim_delivery(deliveries), "delivery_id"))

    def add_dim_time() -> None:
        new = wh.spark.read.parquet(wh.path("dds", "time_marks")).where((F.col(sinks.BATCH_PARTITION) == key) & F.col("in_range"))
        append_star_rows(new.drop("in_range", sinks.BATCH_PARTITION), wh.path("dds", "dim_time"), key)

    def add_facts() -> None:
        """Every delivery not yet a fact, matched to any known order version."""
        orders = wh.staged("mongo_orders").select("_id", "client", "restaurant", "update_time", "inserted_at")
        if delivery_mode == "append":
            # Earlier deliveries that are no facts yet waited for their order, so only a pending order can complete them.
            candidates = wh.staged("api_delivery")
            if "mongo_orders" in pend:
                waited = candidates.where("flag").join(pend["mongo_orders"].select(F.col("_id").alias("order_id")), "order_id", "left_semi")
                candidates = waited.select(*candidates.columns) if deliveries is None else waited.select(*candidates.columns).unionByName(deliveries)
            else:
                candidates = deliveries
        else:
            candidates = deliveries if deliveries is not None else wh.staged("api_delivery")
        facts, start = _others(wh, "fact_table", key), 0
        if facts is not None:
            start = facts.agg(F.max("id")).first()[0] or 0
            candidates = candidates.join(facts.select("delivery_id"), "delivery_id", "left_anti")
        # Written first, the candidates have a known size: while they are few, the orders are searched for theirs without a shuffle.
        scratch = sinks.new_run_dir(wh.spark, "fact_candidates")
        candidates.select("delivery_id", "order_id", "deliveryman_id", "order_date_created").write.parquet(scratch)
        candidates = wh.spark.read.parquet(scratch)
        wanted = orders.join(candidates.select(F.col("order_id").alias("_id")), "_id", "left_semi")
        append_star_rows(star.fact_rows(candidates, newest(wanted), wh.read("dds", "time_marks"), start=start), wh.path("dds", "fact_table"), key)

    def add_times_and_facts() -> None:
        """Time rows for new order timestamps, numbered after the existing ones; then the rows that refer to them."""
        after = []
        if deliveries is not None:
            append_star_rows(star.order_times(deliveries, _others(wh, "time_marks", key)), wh.path("dds", "time_marks"), key)
            after.append(add_dim_time)
        if (deliveries is not None or "mongo_orders" in pend) and wh.exists("dds", "time_marks"):
            after.append(add_facts)
        sinks.run_concurrently(after)

    # The longest chain of steps goes first; the others run beside it.
    sinks.run_concurrently([add_times_and_facts, *steps])
    wh.mark_batches(pending)
    return True


def append_star_rows(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` as the partition ``key`` of an append-only star table, replacing only it."""
    (
        df.withColumn(sinks.BATCH_PARTITION, F.lit(key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(sinks.BATCH_PARTITION)
        .parquet(path)
    )


def incremental_load(wh: Warehouse, sources: dict[str, DataFrame], load_ts, year: int, month: int) -> DataFrame:
    """One incremental run over ``sources`` (the same tables as a full load reads)."""
    log_mark = wh.watermarks.get(watermarks.LOG_SOURCE)
    doc_mark = wh.watermarks.get(watermarks.DOCUMENT_SOURCE)
    if log_mark is None or doc_mark is None:
        raise ValueError("no watermark is stored; run a full load first")

    wh.start_load("changes", load_ts)
    # The new marks are read first and bound what is staged: rows written meanwhile wait for the next run.
    new_log_mark = watermarks.log_watermark(sources["change_log"]).first()["watermark"]
    new_doc_mark = full_document_mark(sources[table] for table in COLLECTIONS.values())
    up_to = lambda time, mark: F.lit(True) if mark is None else time <= F.lit(mark).cast("timestamp_ntz")
    stage_rest(wh, sources["delivery"], sources["courier"], load_ts, keep_equal=True)
    stage_log(wh, sources["change_log"].where(up_to(F.col("time"), new_log_mark)), load_ts, log_mark)
    # A document without an update time cannot be placed against the mark: it counts as changed unless it is staged as it is.
    changed = {
        name: without_staged_undated(wh, name, sources[table].where(
            (bdate("update_time") > F.lit(doc_mark).cast("timestamp_ntz")) & up_to(bdate("update_time"), new_doc_mark)
            | bdate("update_time").isNull()
        ), load_ts)
        for name, table in COLLECTIONS.items()
    }
    stage_documents(wh, changed, load_ts, replace=False)
    apply_pending(wh)
    mart = build_mart(wh, year, month)

    for source, old, new in ((watermarks.LOG_SOURCE, log_mark, new_log_mark), (watermarks.DOCUMENT_SOURCE, doc_mark, new_doc_mark)):
        if new is not None and new > old:
            wh.watermarks.set(source, new)
    wh.finish_load("changes", load_ts)
    return mart


def full_document_mark(collections: Iterable[DataFrame]):
    """Largest update time at full precision, so later changes in the same second are not skipped."""
    times = reduce(DataFrame.unionByName, [docs.select(bdate("update_time").alias("t")) for docs in collections])
    return times.agg(F.max("t")).first()[0]


def catch_up(wh: Warehouse, delivery_mode: str = "append") -> int:
    """Apply pending batches one at a time, oldest first, until none is left; returns the passes made.

    The pending load times are listed once; each pass then applies the
    batches up to its time, so no batch is stranded behind a newer one. A
    last check confirms nothing is left pending.
    """
    pending = pending_batches(wh)
    passes = 0
    for inserted_at in sorted({t for times in pending.values() for t in times}):
        due = {table: [inserted_at] for table, times in pending.items() if inserted_at in times}
        apply_pending(wh.up_to(inserted_at), delivery_mode, due)
        passes += 1
    if apply_pending(wh, delivery_mode):
        passes += 1
    return passes
