"""Running revenue per order date and channel over streamed lines.

No watermark: a line is never dropped for lateness, and a late line updates
the day it belongs to. Each batch stores what it adds to its dates and channels,
and the totals are the sum over batches. So a batch costs what its own lines cost,
and no state has to be loaded and saved for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.plans import retail
from martwright.schema import AMOUNT
from martwright.streaming.sinks import write_batch


def start_daily_revenue(
    lines: DataFrame, products: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query that counts lines and revenue per (order_date, channel) of passing
    lines with a readable date; each batch writes what it adds to ``out_root/added``."""
    out = out_root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        passing = retail.staged_lines(retail.flag_lines(batch, products))
        counted = retail.conform(passing).where(F.col("order_date").isNotNull())
        added = counted.groupBy("order_date", "channel").agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"))
        write_batch(added, f"{out}/added", batch_id)

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_daily_revenue(spark: SparkSession, out_root: str) -> DataFrame:
    """The totals per (order_date, channel) over every line received so far."""
    added = spark.read.parquet(f"{out_root.rstrip('/')}/added")
    return added.groupBy("order_date", "channel").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).try_cast(AMOUNT).alias("revenue")
    )
