"""Streaming staging of the change log, order documents and chat messages, and running marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_if_written
from tessera.operators import changes, documents, marts, vault
from tessera.functions.text import read_timestamp
from tessera.operators.watermarks import DOCUMENT_FLOOR, DOCUMENT_SOURCE, WatermarkStore, loaded_document_watermark

BATCH = "batch_id"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition; a replay of the batch replaces it."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _run(stream: DataFrame, checkpoint: str, handler, name: str) -> None:
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _source(spark: SparkSession, folder: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stage_change_log(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, target: str,
                     max_files: int | None = None) -> None:
    """Decode each new log row into ``<target>/<table>``, exactly once across restarts.

    Late rows (a time earlier than rows already staged) are staged like any
    other: progress is tracked by file, not by time.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for table in changes.IMAGE_SCHEMAS:
            decoded = changes.decode(batch, table).withColumn("table_name", F.lit(table))
            _write_batch(decoded, f"{target}/{table}", batch_id)
        batch.unpersist()

    _run(_source(spark, source, schema, max_files), checkpoint, handle, "change_log_staging")


def staged_log_rows(spark: SparkSession, target: str) -> DataFrame:
    out = None
    for table in changes.IMAGE_SCHEMAS:
        rows = read_if_written(spark, f"{target}/{table}")
        if rows is None:
            continue
        rows = rows.select("log_id", "table_name", "time")
        out = rows if out is None else out.unionByName(rows)
    return out


def stage_order_documents(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, target: str,
                          max_files: int | None = None) -> None:
    """Flatten each new order document into ``<target>/orders`` with its child rows.

    Each table is made from the batch's files, not from a cached batch, whose
    partitions hold whole documents in memory at several times their size.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(documents.flatten_documents(batch), f"{target}/orders", batch_id)
        _write_batch(documents.explode_ordered_dishes(batch), f"{target}/ordered_dish", batch_id)
        _write_batch(documents.explode_statuses(batch), f"{target}/statuses", batch_id)

    _run(_source(spark, source, schema, max_files), checkpoint, handle, "order_document_staging")


def stage_collection(spark: SparkSession, name: str, source: str, schema: T.StructType, checkpoint: str, target: str,
                     marks: WatermarkStore, max_files: int | None = None) -> None:
    """Stage each new document of collection ``name`` with its child rows, then advance the document mark.

    A batch's mark is committed after its rows, and only forwards: a batch that
    fails leaves it as it was, a replayed one replaces its own rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(documents.flatten_documents(batch), f"{target}/{name}", batch_id)
        for field, explode in documents.CHILD_TABLES[name].items():
            _write_batch(explode(batch), f"{target}/{name}_{field}", batch_id)
        marks.advance(DOCUMENT_SOURCE, loaded_document_watermark(batch))

    _run(_source(spark, source, schema, max_files), checkpoint, handle, f"{name}_staging")


def streamed_documents(spark: SparkSession, target: str, marks: WatermarkStore) -> DataFrame:
    """``source, watermark, documents``: the current mark, at least its floor, and the documents staged by :func:`stage_collection`."""
    staged = [read_if_written(spark, f"{target}/{name}") for name in documents.CHILD_TABLES]
    ids = [df.select(F.lit(k).alias("k"), "_id") for k, df in enumerate(staged) if df is not None]
    count = F.count_distinct("k", "_id").alias("documents")
    rows = reduce(DataFrame.unionByName, ids) if ids else spark.createDataFrame([], "k int, _id string")
    mark = max(marks.get(DOCUMENT_SOURCE) or DOCUMENT_FLOOR, DOCUMENT_FLOOR)
    return rows.agg(count).select(F.lit(DOCUMENT_SOURCE).alias("source"), F.lit(mark).cast("timestamp_ntz").alias("watermark"), "documents")


def typed_chat_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    raw = _source(spark, source, schema, max_files)
    return raw.select(
        F.col("msg_id").cast("long").alias("msg_id"),
        read_timestamp(F.col("msg_time"), 9).alias("msg_time"),
        F.col("msg_from").cast("long").alias("msg_from"),
        F.col("msg_to").cast("long").alias("msg_to"),
        F.col("text_message"),
        F.col("msg_group_id").cast("long").alias("msg_group_id"),
    )


def feed_message_vault(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, target: str,
                       load_ts, max_files: int | None = None) -> None:
    """Hash each new message once into the message hub, satellite and the two message links.

    Deduplication on ``msg_id`` is kept in the stream's state, so a message
    seen again in a later file never adds a row.
    """
    chats = typed_chat_stream(spark, source, schema, max_files).dropDuplicates(["msg_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        _write_batch(vault.hub_messages(batch, load_ts), f"{target}/h_chats", batch_id)
        _write_batch(vault.sat_message(batch, load_ts), f"{target}/s_chat_info", batch_id)
        _write_batch(vault.link_group_message(batch, load_ts), f"{target}/L_groups", batch_id)
        _write_batch(vault.link_person_message(batch, load_ts), f"{target}/L_person_chat", batch_id)
        batch.unpersist()

    _run(chats, checkpoint, handle, "message_vault")


def _overwrite(batch: DataFrame, path: str) -> None:
    batch.write.mode("overwrite").parquet(path)


def count_group_messages(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str, target: str,
                         max_files: int | None = None) -> None:
    """Running distinct messages and distinct senders per group.

    Two stateful queries: messages deduplicated by id then counted per group,
    and (group, sender) pairs deduplicated then counted. Each writes its whole,
    small result (one row per group) on every batch.
    """
    chats = typed_chat_stream(spark, source, schema, max_files).where(F.col("msg_group_id").isNotNull())
    messages = chats.dropDuplicates(["msg_id"]).groupBy("msg_group_id").agg(F.count(F.lit(1)).alias("message_count"))
    senders = (
        chats.where(F.col("msg_from").isNotNull())
        .select("msg_group_id", "msg_from")
        .dropDuplicates(["msg_group_id", "msg_from"])
        .groupBy("msg_group_id")
        .agg(F.count(F.lit(1)).alias("sender_count"))
    )
    for name, agg in (("messages", messages), ("senders", senders)):
        (
            agg.writeStream.queryName(f"group_{name}")
            .outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(lambda b, _i, p=f"{target}/{name}": _overwrite(b, p))
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )


def group_message_counts(spark: SparkSession, target: str) -> DataFrame:
    messages = spark.read.parquet(f"{target}/messages")
    senders = read_if_written(spark, f"{target}/senders")
    if senders is None:
        senders = spark.createDataFrame([], "msg_group_id long, sender_count long")
    return messages.join(senders, "msg_group_id", "left").select(
        "msg_group_id", "message_count", F.coalesce("sender_count", F.lit(0)).cast("long").alias("sender_count")
    )


def courier_income_stream(spark: SparkSession, source: str, schema: T.StructType, orders: DataFrame,
                          couriers: DataFrame, checkpoint: str, target: str, max_files: int | None = None) -> None:
    """Keep per courier-month aggregates current as delivery records stream in.

    Records are deduplicated on ``delivery_id`` in the stream's state, joined to
    the static orders and couriers, and aggregated by courier and month; the
    whole aggregate (one row per courier and month) is rewritten each batch.
    """
    records = _source(spark, source, schema, max_files).dropDuplicates(["delivery_id"])
    deliveries = records.select(
        "delivery_id",
        "order_id",
        "deliveryman_id",
        read_timestamp("delivery_time").alias("delivery_time"),
        F.col("rating").try_cast("int").alias("rating"),
        F.col("tips").try_cast("int").alias("tips"),
    ).where(F.col("delivery_time").isNotNull())
    detail = marts.delivery_detail(deliveries, orders, couriers)
    agg = marts.courier_aggregates(detail, by_month=True)
    (
        agg.writeStream.queryName("courier_income")
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda b, _i: _overwrite(b, target))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def courier_income_from_stream(spark: SparkSession, target: str) -> DataFrame:
    return marts.income_from_aggregates(spark.read.parquet(target))
