"""Structured Streaming jobs over the order and payment feeds.

Each job reads its feed with the fixed source schema from a folder of
Parquet files, processes what is available (``availableNow``) and keeps its
progress in a checkpoint under ``spark.checkpoint.dir``.  File sinks commit
each micro-batch atomically through their metadata log, so a stop at any
point followed by a restart neither loses nor repeats a row.  No watermark
is set: late rows are kept, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions import money
from emporia.operators import quality
from emporia.session import stream_checkpoint, workspace
from emporia.sources import raw, schemas, store


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None,
              file_glob: str | None = None) -> DataFrame:
    """Stream the Parquet files of one source from ``folder`` in arrival order.

    ``file_glob`` picks this table when the folder also holds other tables (for
    example ``shop_orders.parquet``), be it a single file or a folder of files.
    """
    reader = spark.readStream.schema(schemas.ALL_SOURCES[table]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        # Streams accept a single file only by a pattern, which the braces make of any name.
        reader, folder = reader.option("basePath", folder), f"{folder.rstrip('/')}/{{{file_glob}}}"
    return raw.conform(reader.parquet(folder), schemas.ALL_SOURCES[table])


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_orders(spark: SparkSession, folder: str, target: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True,
                  file_glob: str | None = None):
    """Append the order feed to a bronze table, exactly once."""
    stream = read_feed(spark, folder, "shop_orders", files_per_batch, file_glob)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def validate_payments(spark: SparkSession, folder: str, passed: str, quarantine: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                  file_glob: str | None = None):
    """Route each payment row to the bronze table or, with messages, to quarantine.

    Two sinks with complementary filters over the same feed; each has its own
    checkpoint and commits batches atomically, so every row lands exactly once
    in exactly one of them.
    """
    stream = read_feed(spark, folder, "order_payments", files_per_batch, file_glob)
    failing = quality.any_payment_failure(stream)
    good = stream.filter(~failing)
    bad = quality.with_payment_messages(stream.filter(failing))
    queries = []
    for name, frame, path in (("passed", good, passed), ("quarantine", bad, quarantine)):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def daily_revenue(spark: SparkSession, folder: str, orders: DataFrame, target: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True,
                  file_glob: str | None = None):
    """Keep revenue per purchase day up to date as payments stream in.

    Payments are joined to the static order table and aggregated by day in
    Spark's state store (one small row per day).  After each micro-batch the
    complete daily table is written to a new folder and published, so readers
    keep what they have opened, and replaying a batch after a restart publishes
    the same table again.  ``store.read_current(spark, target, "daily")`` reads it.
    """
    stream = read_feed(spark, folder, "order_payments", files_per_batch, file_glob)
    days = orders.filter(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    per_day = stream.join(days, "order_id").groupBy("purchase_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.coalesce(F.sum(money.cents("payment_value", money.PAYMENT_PRECISION)), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = store.new_version_id()
        store.write_table(batch, f"{store.version_path(target, version)}/daily")
        store.publish(spark, target, version, note=f"micro-batch {batch_id}")

    writer = (per_day.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def resume_or_start(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """The folder that the streaming job ``name`` fills under ``root``, and its checkpoint.

    Rows and progress are kept in different places, and both places note which
    folder is being filled.  If either was lost, they no longer agree, and the
    job fills a new folder from the whole feed: old progress would skip the lost
    rows, and a file sink would skip new rows as batches that it has already.
    """
    progress = stream_checkpoint(spark, root, name)
    version = store.current_version(spark, root)
    if version is None or version != store.current_version(spark, progress):
        version = store.new_version_id()
        for place in (progress, root):
            store.publish(spark, place, version, note=name)
    return store.version_path(root, version), store.version_path(progress, version)


def streaming_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order feed into bronze orders; return the bronze table."""
    folder, checkpoint = resume_or_start(spark, f"{workspace(spark, source_dir)}/stream/orders", "order_ingest")
    target = f"{folder}/bronze_orders"
    _run(ingest_orders(spark, source_dir, target, checkpoint, file_glob="shop_orders.parquet"))
    return spark.read.parquet(target)


def streaming_payment_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the payment feed; return the quarantine table."""
    folder, checkpoint = resume_or_start(spark, f"{workspace(spark, source_dir)}/stream/payments", "payment_validation")
    passed, quarantine = f"{folder}/bronze_payments", f"{folder}/payment_quarantine"
    for q in validate_payments(spark, source_dir, passed, quarantine, checkpoint, file_glob="order_payments.parquet"):
        _run(q)
    return spark.read.parquet(quarantine)


def streaming_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain daily revenue from the payment feed; return the daily table."""
    target, checkpoint = resume_or_start(spark, f"{workspace(spark, source_dir)}/stream/revenue", "daily_revenue")
    orders = raw.read_source(spark, source_dir, "shop_orders")
    _run(daily_revenue(spark, source_dir, orders, target, checkpoint, file_glob="order_payments.parquet"))
    return store.read_current(spark, target, "daily")
