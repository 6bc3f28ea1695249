"""Structured Streaming jobs over order and product-view files.

Sources are Parquet file streams with declared schemas. Exactly-once output
comes from Spark's checkpoints: the file sink records committed batches in
its own log, and ``foreachBatch`` sinks write each micro-batch to a folder
named by its batch id with overwrite, so a replayed batch replaces itself.
Every batch opens and commits all partitions of the state store, so batches are
cut by size: many small files cost no more than a few large ones.
Without a watermark, duplicate removal keeps one state entry per key in the
state store (partitioned across executors, on their disks), which is what "late
rows are never dropped" requires; a deployment that can bound lateness passes
``watermark`` to let Spark expire that state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.sources import tables as tbl

# Files read in one micro-batch, in bytes as stored.
BATCH_BYTES = 256 << 20
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None,
                pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` with its declared schema.

    The table is a folder of part files or a single file; ``pattern`` instead
    names the files of a landing folder. A micro-batch takes about ``BATCH_BYTES``
    of files, or ``files_per_batch`` of them.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(tbl.schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = spark._jvm.org.apache.hadoop.fs.Path(tbl.table_path(folder, name))
    if pattern is None and path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", pattern or path.getName()).parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def order_problems() -> F.Column:
    """Reason a row cannot be ingested, or null for a good row."""
    return (F.when(F.col("order_id").isNull(), "missing order_id")
            .when(F.col("customer_id").isNull(), "missing customer_id")
            .when(F.col("order_date").isNull(), "missing order_date")
            .when(F.col("order_value").isNull(), "missing order_value")
            .when(F.col("order_value") < 0, "negative order_value"))


def ingest_orders(stream: DataFrame, good_path: str, quarantine_path: str, checkpoint: str,
                  watermark: str | None = None) -> None:
    """Good rows once per order id (the first to arrive) to ``good_path``; bad rows with a reason to quarantine."""
    checked = stream.withColumn("reason", order_problems())
    good = checked.where(F.col("reason").isNull()).drop("reason")
    if watermark:
        good = good.withColumn("__t", F.col("order_date").cast("timestamp")).withWatermark("__t", watermark) \
            .dropDuplicatesWithinWatermark(["order_id"]).drop("__t")
    else:
        good = good.dropDuplicates(["order_id"])
    bad = checked.where(F.col("reason").isNotNull())
    q1 = (good.writeStream.format("parquet").option("path", good_path)
          .option("checkpointLocation", os.path.join(checkpoint, "good")).outputMode("append")
          .trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_path)
          .option("checkpointLocation", os.path.join(checkpoint, "quarantine")).outputMode("append")
          .trigger(availableNow=True).start())
    _run(q1)
    _run(q2)


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(path, f"batch_id={batch_id}"))
    return write


ACTIVITY_SCHEMA = ("customer_id bigint, order_count bigint, total_value decimal(20,2), first_order_date date, "
                   "last_order_date date")


def track_customer_activity(stream: DataFrame, changes_path: str, checkpoint: str) -> None:
    """Per-customer running totals, upserted after each micro-batch.

    Orders are de-duplicated by id in the state store; the per-customer
    aggregate emits only changed customers each batch (update mode), and each
    batch's changes are stored under its batch id.
    """
    orders = stream.dropDuplicates(["order_id"])
    activity = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.sum("order_value").alias("total_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    q = (activity.writeStream.outputMode("update").foreachBatch(_batch_writer(changes_path))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def current_activity(spark: SparkSession, changes_path: str) -> DataFrame:
    """The upserted table: each customer's row from its latest batch."""
    ch = spark.read.parquet(changes_path)
    latest = ch.groupBy("customer_id").agg(F.max_by(F.struct(*[c for c in ch.columns if c != "customer_id"]),
                                                    F.col("batch_id")).alias("r"))
    return latest.select("customer_id", F.col("r.order_count").cast("long").alias("order_count"),
                         F.coalesce(F.col("r.total_value"), F.lit(0)).cast("decimal(20,2)").alias("total_value"),
                         F.col("r.first_order_date").alias("first_order_date"),
                         F.col("r.last_order_date").alias("last_order_date"))


def count_views_hourly(stream: DataFrame, changes_path: str, checkpoint: str) -> None:
    """Hourly views per product and viewer; repeated deliveries once, late views still counted.

    State holds the view ids. Each batch stores what its new views add per (hour, product,
    viewer), so counts and distinct viewers come out exactly when the hourly table is read.
    """
    write = _batch_writer(changes_path)

    def add(views: DataFrame, batch_id: int) -> None:
        write(views.groupBy(F.window("view_timestamp", "1 hour").start.alias("window_start"), "product_id",
                            "customer_id").agg(F.count(F.lit(1)).alias("views")), batch_id)

    views = stream.select("view_id", "view_timestamp", "product_id", "customer_id").dropDuplicates(["view_id"])
    q = (views.writeStream.outputMode("append").foreachBatch(add)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(q)


def hourly_view_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    ch = spark.read.parquet(changes_path)
    w = ["window_start", "product_id", "customer_id"]
    per_viewer = ch.groupBy(*w).agg(F.sum("views").alias("views"))
    return per_viewer.groupBy("window_start", "product_id").agg(
        F.sum("views").cast("long").alias("views"), F.count(F.lit(1)).cast("long").alias("viewers"))

