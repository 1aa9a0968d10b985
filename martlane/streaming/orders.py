"""Streaming jobs over arriving order files.

``ingest_order_files`` appends every row of every new file to a landing table
exactly once: the file source logs which files make up each micro-batch and the
file sink commits each batch once, both under one checkpoint folder, so a stop
and restart at any point neither loses nor repeats rows.

``update_daily_orders`` keeps, per purchase day, the number of distinct orders
and the latest load stamp, with no lateness cut-off.  Streaming aggregations
cannot count distinct values, so each micro-batch writes two small results into
folders named after its batch id: the (day, order) pairs not seen in earlier
batches, and its greatest load stamp per day.  Re-running a batch after a
failure rewrites the same folders with the same content, so the state is
exactly-once.  The result is read from those folders at any time.

``update_order_gaps`` keeps the days between each customer's successive orders.  Each
micro-batch is merged into a stored model that builds only the customers it names again, from all
their rows, so an order may arrive however late.  A batch that runs again after a failure
replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from martlane.functions.casts import lenient_timestamp
from martlane.operators.refresh import RefreshedModel
from martlane.schemas import LOAD_STAMP, ORDERS


def order_file_schema() -> T.StructType:
    """The declared order schema: every business column text, plus the load stamp."""
    fields = list(ORDERS.string_schema().fields) + [T.StructField(LOAD_STAMP, T.TimestampNTZType(), True)]
    return T.StructType(fields)


def order_file_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Order files arriving in ``source_dir`` (Parquet), oldest first, with the declared schema."""
    reader = spark.readStream.schema(order_file_schema()).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


def ingest_order_files(
    spark: SparkSession, source_dir: str, landing_path: str, checkpoint_path: str, files_per_batch: int | None = None
) -> None:
    """Append all files that have arrived and not yet been ingested, then stop."""
    query = (
        order_file_stream(spark, source_dir, files_per_batch)
        .writeStream.format("parquet")
        .option("path", landing_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return None


def _apply_daily_batch(state_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            "order_id",
            F.to_date(lenient_timestamp("order_purchase_timestamp")).alias("purchase_date"),
            F.col(LOAD_STAMP),
        ).where(F.col("purchase_date").isNotNull())
        rows = rows.withColumn("purchase_month", F.date_format("purchase_date", "yyyy-MM"))
        maxes = rows.groupBy("purchase_date").agg(F.max(LOAD_STAMP).alias("last_loaded_at"))
        maxes.write.mode("overwrite").parquet(f"{state_dir}/day_max/batch_id={batch_id}")
        pairs = rows.select("purchase_month", "purchase_date", "order_id").distinct()
        seen = _read_partitioned(spark, f"{state_dir}/pairs")
        if seen is not None:
            # The scan reads the folders of the batch's own months only.
            months = [r[0] for r in rows.select("purchase_month").distinct().collect()]
            earlier = seen.where((F.col("batch_id") < batch_id) & F.col("purchase_month").isin(months)).drop("batch_id")
            pairs = pairs.join(earlier, ["purchase_month", "purchase_date", "order_id"], "left_anti")
        pairs.write.mode("overwrite").partitionBy("purchase_month").parquet(f"{state_dir}/pairs/batch_id={batch_id}")

    return apply


def update_daily_orders(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_path: str, files_per_batch: int | None = None
) -> None:
    """Fold all newly arrived order files into the per-day state, then stop."""
    query = (
        order_file_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(_apply_daily_batch(state_dir))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per purchase day: distinct orders and the latest load stamp, as of the last applied batch."""
    pairs = spark.read.option("basePath", f"{state_dir}/pairs").parquet(f"{state_dir}/pairs")
    counts = pairs.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("orders"))
    maxes = (
        spark.read.option("basePath", f"{state_dir}/day_max")
        .parquet(f"{state_dir}/day_max")
        .groupBy("purchase_date")
        .agg(F.max("last_loaded_at").alias("last_loaded_at"))
    )
    return counts.join(maxes, "purchase_date").select("purchase_date", F.col("orders").cast("bigint"), "last_loaded_at")


def order_gaps(orders_raw: DataFrame) -> DataFrame:
    """Every order but a customer's first, with its predecessor and the calendar days between them.

    An order is a (customer_id, order_id) pair and counts from its earliest purchase time.  Rows are ordered
    within single days, and days among each other, so no task holds all orders of one customer.
    """
    bought = lenient_timestamp("order_purchase_timestamp")
    orders = orders_raw.groupBy("customer_id", "order_id").agg(F.min(bought).alias("at")).where(F.col("at").isNotNull())
    orders = orders.select("customer_id", F.to_date("at").alias("day"), F.struct("at", "order_id").alias("o"))
    days = orders.groupBy("customer_id", "day").agg(F.max("o").alias("last"))
    earlier = days.select("customer_id", "day", F.lag("last").over(Window.partitionBy("customer_id").orderBy("day")).alias("earlier"))
    same_day = F.lag("o").over(Window.partitionBy("customer_id", "day").orderBy("o"))
    found = orders.withColumn("same_day", same_day).join(earlier, ["customer_id", "day"])
    previous = F.coalesce("same_day", "earlier")
    return found.where(previous.isNotNull()).select(
        "customer_id",
        "o.order_id",
        F.col("o.at").alias("order_purchase_timestamp"),
        previous["order_id"].alias("previous_order_id"),
        F.date_diff("day", F.to_date(previous["at"])).cast("bigint").alias("days_since_previous"),
    )


def order_gap_model(spark: SparkSession, state_dir: str, buckets: int = 8) -> RefreshedModel:
    """The stored gaps at ``state_dir``; its ``read`` gives them as of the last applied batch."""
    return RefreshedModel(spark, state_dir, "customer_id", lambda t: order_gaps(t["order_headers"]), buckets)


def update_order_gaps(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_path: str, files_per_batch: int | None = None
) -> None:
    """Fold all newly arrived order files into the stored gaps, then stop."""
    model = order_gap_model(spark, state_dir)
    query = (
        order_file_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, batch_id: model.merge(f"batch {batch_id}", {"order_headers": batch}))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
