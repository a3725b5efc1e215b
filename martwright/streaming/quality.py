"""The nine quality counters, kept current while lines stream in.

One running aggregation counts all lines and the lines of each order id. Spark's
state store keeps its rows, one per id, on local disk and in the checkpoint, so
that the counters survive restarts and ids need not fit into memory. An id adds one
duplicate when its count first reaches two, in whichever batch that happens.
NULL is one id. Counting begins before the shuffle, so that an id with
very many lines is no more work than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.plans import retail
from martwright.streaming.sinks import write_batch

COUNTERS = [
    "total_rows",
    "null_order_id",
    "null_customer_id",
    "null_product_id",
    "null_store_id",
    "duplicate_order_ids",
    "invalid_product_ids",
    "passed_rows",
    "failed_rows",
]

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_quality_counters(
    lines: DataFrame, products: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query that writes the running counters after each batch, and the duplicates it added, to ``out_root/counters``."""
    spark = lines.sparkSession
    flagged = retail.flag_lines(lines, products)
    # The same for all lines of a batch, and later in each batch than in the one before.
    arrived = F.unix_millis(F.current_timestamp()).cast("decimal(20,0)")
    narrow = flagged.select(
        "order_id",
        arrived.alias("arrived"),
        *[F.col(c).isNull().alias(f"null_{c}") for c in retail.REQUIRED_COLUMNS],
        F.array_contains(F.split("failed_rules", ","), F.lit("product_id_unknown")).alias("invalid_product_ids"),
        (~F.col("dq_failed")).alias("passed_rows"),
        F.col("dq_failed").alias("failed_rows"),
    )
    counts = narrow.rollup("order_id").agg(
        F.grouping("order_id").alias("all_lines"),
        F.count(F.lit(1)).alias("total_rows"),
        F.min("arrived").alias("first"),
        F.max("arrived").alias("last"),
        F.sum("arrived").alias("sum"),
        *[F.count_if(F.col(c)).alias(c) for c in COUNTERS if c in narrow.columns],
    )
    # True if at most one of an id's lines came before its last batch.
    new = F.col("sum") == F.col("first") + (F.col("total_rows") - 1) * F.col("last")
    duplicate = (F.col("all_lines") == 0) & (F.col("total_rows") > 1) & new
    out = out_root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        running = [F.max(F.when(F.col("all_lines") == 1, F.col(c))).alias(c) for c in COUNTERS if c in batch.columns]
        write_batch(batch.agg(*running, F.count_if(duplicate).alias("duplicate_order_ids")), f"{out}/counters", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # A query keeps the settings that it was started with.
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def current_counters(spark: SparkSession, out_root: str) -> DataFrame:
    """The nine counters over every line received so far (one row)."""
    batches = spark.read.parquet(f"{out_root.rstrip('/')}/counters")
    # Running counters never fall, so the latest are the largest.
    return batches.agg(
        *[F.coalesce((F.sum if c == "duplicate_order_ids" else F.max)(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS]
    )
