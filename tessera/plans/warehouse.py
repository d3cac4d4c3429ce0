"""Layout of a delivery warehouse on storage, and the staging and star steps shared by its loads.

A warehouse lives under one root folder::

    staging/  pg_payment pg_dish pg_<table>_log  mongo_orders mongo_clients
              mongo_restaurants mongo_ordered_dish mongo_statuses mongo_menu
              api_delivery api_deliveryman
    dds/      dim_clients dim_restaurants dim_orders dim_delivery
              dim_deliveryman dim_time time_marks fact_table
    cdm/      deliveryman_income
    meta/     watermarks ledger loads undated_<collection>

Staging tables append one partition per load batch (``inserted_at``), REST
tables and upserted dimensions are versioned, and the marts are overwritten.
Steps commit in the order data, batch ledger, watermark, so a failed run can
be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import bdate, oid
from tessera.operators import batches, changes, documents, marts, rest, star
from tessera.operators.staging import stage_as_text, stamp_audit
from tessera.operators.watermarks import WatermarkStore
from tessera.sources import sinks
from tessera.sources.tables import read_if_written

COLLECTIONS = {"orders": "order_docs", "clients": "customer_docs", "restaurants": "restaurant_docs"}
CHILDREN = [("orders", "ordered_dish"), ("orders", "statuses"), ("restaurants", "menu")]


class Warehouse:
    """A delivery warehouse under ``root``.

    Versioned tables are read through the pointers this object last switched,
    so write them through :meth:`write_version`; a table switched by another
    writer is seen by a new ``Warehouse`` object.
    """

    def up_to(self, until) -> "Warehouse":
        """The same warehouse, reading only staging batches loaded at or before ``until``."""
        view = Warehouse(self.spark, self.root, until)
        view._versions = self._versions
        view._processed = self._processed
        return view

    def __init__(self, spark: SparkSession, root: str, until=None):
        """``until`` limits staging reads to batches loaded at or before that time."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.until = until
        self._versions: dict[str, list[Row]] = {}
        self._processed: dict[str, dict] = {}
        self.watermarks = WatermarkStore(spark, f"{self.root}/meta/watermarks")
        self.ledger = batches.BatchLedger(spark, f"{self.root}/meta/ledger")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def read(self, layer: str, table: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(layer, table))
        return df.drop(sinks.BATCH_PARTITION) if sinks.BATCH_PARTITION in df.columns else df

    def parts(self, layer: str, table: str) -> list[Row]:
        """Folders of a versioned table, see :func:`sinks.current_parts`; those this object wrote or read are remembered."""
        path = self.path(layer, table)
        if path not in self._versions:
            found = sinks.current_parts(self.spark, path)
            if not found:
                return []
            self._versions[path] = found
        return self._versions[path]

    def read_version(self, layer: str, table: str) -> DataFrame:
        """The current version of a versioned table, with the rows upserted into it since."""
        parts = self.parts(layer, table)
        if not parts:
            raise FileNotFoundError(f"no version of {self.path(layer, table)} has been written")
        return sinks.read_parts(self.spark, parts)

    def write_version(self, df: DataFrame, layer: str, table: str, switch: bool = True) -> str:
        path = self.path(layer, table)
        version = sinks.write_version(self.spark, df, path, switch=switch)
        if switch:
            self._versions.pop(path, None)
        return version

    def switch_version(self, layer: str, table: str, version: str) -> None:
        path = self.path(layer, table)
        sinks.switch_version(self.spark, path, version)
        self._versions.pop(path, None)

    def upsert(self, rows: DataFrame, layer: str, table: str, key: str) -> None:
        """Put ``rows``, unique on ``key``, in place of the table's rows of equal key; only they are written.

        From time to time the table is written whole, so that readers never merge many small parts.
        """
        parts = self.parts(layer, table)
        if not parts:
            self.write_version(rows, layer, table)
            return
        path = self.path(layer, table)
        self._versions[path] = parts = sinks.add_upserts(self.spark, rows, path, key, parts)
        if len(parts) > sinks.MOST_UPSERTS:
            self.write_version(sinks.read_parts(self.spark, parts), layer, table)

    def exists(self, layer: str, table: str) -> bool:
        return read_if_written(self.spark, self.path(layer, table)) is not None

    def staged_batch(self, table: str, like: DataFrame, load_ts) -> DataFrame:
        """Rows of ``table`` that the load at ``load_ts`` staged; none, with the columns of ``like``, if it wrote nothing."""
        rows = read_if_written(self.spark, self.path("staging", table), like.schema)
        rows = self.spark.createDataFrame([], like.schema) if rows is None else rows
        return rows.select(*like.columns).where(F.col("inserted_at") == F.lit(load_ts).cast("timestamp_ntz"))

    def start_load(self, kind: str, load_ts) -> None:
        """Refuse a load time under which a load of this kind was finished: appending would replace its rows.

        A load that stopped midway was not finished, so it can be repeated under its own time.
        """
        done = read_if_written(self.spark, self.path("meta", "loads"), "kind string, load_ts timestamp_ntz")
        if done is not None and done.where((F.col("kind") == kind) & (F.col("load_ts") == F.lit(load_ts).cast("timestamp_ntz"))).count():
            raise ValueError(f"{kind} were already loaded under the load time {load_ts}")

    def finish_load(self, kind: str, load_ts) -> None:
        self.spark.createDataFrame([(kind, load_ts)], "kind string, load_ts timestamp_ntz").coalesce(1).write.mode("append").parquet(
            self.path("meta", "loads"))

    def processed_batches(self, table: str) -> list:
        """Load times of ``table``'s batches recorded as processed (one row per batch, read once)."""
        if "rows" not in self._processed:
            by_table: dict[str, list] = {}
            for r in self.ledger.read().distinct().collect():
                by_table.setdefault(r["table_name"], []).append(r["inserted_at"])
            self._processed["rows"] = by_table
        return self._processed["rows"].get(table, [])

    def mark_processed(self, staged_batches: dict[str, DataFrame]) -> None:
        """Commit batches to the ledger and forget the ledger rows read so far."""
        self.ledger.mark_all(staged_batches)
        self._processed.clear()

    def mark_batches(self, load_times: dict[str, list]) -> None:
        """Commit batches, known by their load times, to the ledger."""
        self.ledger.add([(table, t) for table, times in load_times.items() for t in times])
        for table, times in load_times.items():
            known = self.processed_batches(table)
            self._processed["rows"][table] = known + [t for t in times if t not in known]

    def staged(self, table: str) -> DataFrame:
        """A staging table with its processed flags applied from the ledger.

        Processed batches become a predicate on the batch partition column, so
        reading only pending rows prunes the processed partitions at the scan.
        """
        done = self.processed_batches(table)
        if table.startswith("api_"):
            df = self.read_version("staging", table)
            batch = F.col("inserted_at")
            values = done
            limit = None if self.until is None else F.lit(self.until).cast("timestamp_ntz")
        else:
            df = self.spark.read.parquet(self.path("staging", table))
            batch = F.col(sinks.BATCH_PARTITION)
            values = [batch_key(t) for t in done]
            limit = None if self.until is None else F.lit(batch_key(self.until))
        if limit is not None:
            df = df.where(batch <= limit)
        if values:
            df = df.withColumn("flag", F.col("flag") | batch.isin(values))
        return df.drop(sinks.BATCH_PARTITION) if sinks.BATCH_PARTITION in df.columns else df


def batch_key(ts) -> str:
    """Text value of a batch's partition: its load time to the microsecond (same order as the time)."""
    return ts.strftime("%Y%m%dT%H%M%S%f")


# ------------------------------------------------------------------ staging


def stage_relational(wh: Warehouse, tables: dict[str, DataFrame], load_ts, replace: bool = True) -> None:
    """Copy relational tables whole into text staging (``pg_<name>``)."""
    write = sinks.overwrite_batches if replace else sinks.append_batch
    sinks.run_concurrently(
        (lambda df=df, name=name: write(stamp_audit(stage_as_text(df), load_ts), wh.path("staging", f"pg_{name}")))
        for name, df in tables.items()
    )


def staged_log_versions(log: DataFrame, table: str, load_ts) -> DataFrame:
    """Decoded log versions of ``table`` as staging text, with ``log_id``, ``inserted_at`` and ``flag``."""
    decoded = changes.decode(log, table)
    cols = [f.name for f in changes.IMAGE_SCHEMAS[table].fields]
    return stamp_audit(stage_as_text(decoded.select(*cols, "log_id")), load_ts)


def stage_log(wh: Warehouse, log: DataFrame, load_ts, watermark=None) -> DataFrame:
    """Append the log rows after ``watermark`` to ``pg_<table>_log``; returns the rows loaded.

    Rows of a table whose columns are not declared go to ``pg_unknown_log`` as they are.
    """
    loaded = log if watermark is None else log.where(F.col("time") > F.lit(watermark).cast("timestamp_ntz"))
    sinks.run_concurrently(
        (lambda t=table: sinks.append_batch(staged_log_versions(loaded, t, load_ts), wh.path("staging", f"pg_{t}_log")))
        for table in changes.IMAGE_SCHEMAS
    )
    unknown = loaded.where(~F.col("table_name").isin(list(changes.IMAGE_SCHEMAS)))
    sinks.append_batch(stamp_audit(unknown, load_ts), wh.path("staging", "pg_unknown_log"))
    return loaded


def flat_collections(collections: dict[str, DataFrame], load_ts) -> dict[str, DataFrame]:
    """Staged parent rows and child rows of the collections, keyed by staging table name."""
    out = {}
    for name, docs in collections.items():
        out[f"mongo_{name}"] = stamp_audit(documents.flatten_documents(docs), load_ts)
    for parent, field in CHILDREN:
        if parent in collections:
            explode = documents.CHILD_TABLES[parent][field]
            out[f"mongo_{field}"] = stamp_audit(explode(collections[parent]), load_ts)
    return out


def undated(docs: DataFrame) -> DataFrame:
    """``_key, _mark, _other_mark``: id and 128-bit fingerprint of the documents without an update time."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.where(bdate("update_time").isNull()).select(
        oid("_id").alias("_key"), F.xxhash64(*columns).alias("_mark"), F.xxhash64(F.lit(1), *columns).alias("_other_mark"))


def without_staged_undated(wh: Warehouse, name: str, docs: DataFrame, load_ts) -> DataFrame:
    """``docs`` without the undated documents that an earlier load staged in the same version.

    Fingerprints written by this load itself do not count, so it can be repeated after a failure.
    """
    known = read_if_written(wh.spark, wh.path("meta", f"undated_{name}"))
    if known is None:
        return docs
    known = known.where(F.col("inserted_at") != F.lit(load_ts).cast("timestamp_ntz")).select("_key", "_mark", "_other_mark")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    is_known = ((oid("_id") == F.col("_key")) & (F.xxhash64(*columns) == F.col("_mark"))
                & (F.xxhash64(F.lit(1), *columns) == F.col("_other_mark")) & bdate("update_time").isNull())
    return docs.join(known, is_known, "left_anti")


def stage_documents(wh: Warehouse, collections: dict[str, DataFrame], load_ts, replace: bool = True) -> None:
    """Write flat parents and child tables; a full load discards the old child tables first.

    Fingerprints of undated documents follow once these are written, so that later loads can leave them out.
    """
    write = sinks.overwrite_batches if replace else sinks.append_batch
    sinks.run_concurrently(
        (lambda df=df, table=table: write(df, wh.path("staging", table)))
        for table, df in flat_collections(collections, load_ts).items()
    )
    sinks.run_concurrently(
        (lambda name=name, docs=docs: write(stamp_audit(undated(docs), load_ts), wh.path("meta", f"undated_{name}")))
        for name, docs in collections.items()
    )


def _fingerprint(df: DataFrame) -> tuple:
    """Number of rows and sum of their hashes, apart from the audit columns: equal for equal contents in any order."""
    columns = sorted(c for c in df.columns if c not in ("inserted_at", "flag"))
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first())


def stage_rest(wh: Warehouse, delivery: DataFrame, courier: DataFrame, load_ts, keep_equal: bool = False) -> None:
    """Replace both REST staging tables, switching them only after both were read and written.

    With ``keep_equal`` a table whose records are those already staged stays as it is.
    """
    staged = {
        "api_delivery": stamp_audit(rest.stage_delivery(delivery), load_ts),
        "api_deliveryman": stamp_audit(rest.stage_courier(courier), load_ts),
    }
    names = list(staged)
    written = sinks.run_concurrently(
        (lambda t=t: wh.write_version(staged[t], "staging", t, switch=False)) for t in names
    )
    for t, v in zip(names, written, strict=True):
        if not keep_equal or _fingerprint(wh.spark.read.parquet(v)) != _fingerprint(wh.read_version("staging", t)):
            wh.switch_version("staging", t, v)


# ------------------------------------------------------------------ star


STAR_INPUTS = ["mongo_clients", "mongo_restaurants", "mongo_orders", "api_delivery", "api_deliveryman"]


def build_star(wh: Warehouse) -> None:
    """Full build of the dimensions, time dimension and fact from staging; flags all staging processed."""
    clients = wh.staged("mongo_clients")
    restaurants = wh.staged("mongo_restaurants")
    orders = wh.staged("mongo_orders")
    delivery = wh.staged("api_delivery")
    courier = wh.staged("api_deliveryman")
    dims = {
        "dim_clients": star.dim_clients(clients),
        "dim_restaurants": star.dim_restaurants(restaurants),
        "dim_orders": star.dim_orders(orders),
        "dim_delivery": star.dim_delivery(delivery),
        "dim_deliveryman": star.dim_deliveryman(courier),
    }
    key = "full"

    def write_times():
        times = star.order_times(delivery)
        sinks.overwrite(times.withColumn(sinks.BATCH_PARTITION, F.lit(key)), wh.path("dds", "time_marks"), [sinks.BATCH_PARTITION])
        in_range = wh.spark.read.parquet(wh.path("dds", "time_marks")).where("in_range").drop("in_range")
        sinks.overwrite(in_range, wh.path("dds", "dim_time"), [sinks.BATCH_PARTITION])

    sinks.run_concurrently(
        [(lambda t=t, df=df: wh.write_version(df, "dds", t)) for t, df in dims.items()]
        + [write_times]
    )
    facts = star.fact_rows(delivery, orders, wh.read("dds", "time_marks"))
    sinks.overwrite(facts.withColumn(sinks.BATCH_PARTITION, F.lit(key)), wh.path("dds", "fact_table"), [sinks.BATCH_PARTITION])
    wh.mark_processed({t: wh.staged(t) for t in STAR_INPUTS})


def build_mart(wh: Warehouse, year: int, month: int) -> DataFrame:
    """Overwrite the income mart of one month from the star and the staged deliveries.

    Deliveries come from the delivery dimension's staging snapshot rather than
    the fact, so deliveries whose order time is unreadable (absent from the
    fact) still count in the month of their delivery time.
    """
    # Copies of a delivery are equal, so the month can be chosen, at the scan, before they are collapsed.
    staged = marts.in_month(wh.read_version("staging", "api_delivery"), year, month).dropDuplicates(["delivery_id"])
    deliveries = staged.select(
        "delivery_id",
        "order_id",
        "deliveryman_id",
        "delivery_time",
        F.col("rating").cast("int").alias("rating"),
        F.col("tips").cast("int").alias("tips"),
    )
    orders = wh.read_version("dds", "dim_orders").select("order_id", F.col("cost").cast("long").alias("cost"))
    couriers = wh.read_version("dds", "dim_deliveryman").select(
        F.col("id").alias("deliveryman_id"), F.col("name").alias("deliveryman_name")
    )
    mart = marts.courier_income_mart(marts.delivery_detail(deliveries, orders, couriers), year, month)
    sinks.overwrite(mart, wh.path("cdm", "deliveryman_income"))
    return wh.read("cdm", "deliveryman_income")
