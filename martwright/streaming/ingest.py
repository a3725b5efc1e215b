"""Continuous landing ingestion: split arriving lines into staging and quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.plans import retail
from martwright.streaming.sinks import write_batch


def start_landing_ingest(
    lines: DataFrame,
    products: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that applies the five quality rules to each micro-batch of
    ``lines`` and appends passing lines to ``out_root/staging``, failing ones to
    ``out_root/quarantine`` and per-file counts to ``out_root/files``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running. Restarting with the same ``checkpoint``
    resumes after the last committed batch.
    """
    out = out_root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Kept lines get as many partitions as their size needs, not the session's number for
        # every batch. The session is the query's own, so other queries don't see the setting.
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        flagged = retail.flag_lines(batch, products).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(retail.staged_lines(flagged), f"{out}/staging", batch_id)
            write_batch(retail.quarantined_lines(flagged), f"{out}/quarantine", batch_id)
            per_file = flagged.groupBy(F.col("source_file").alias("file_path")).agg(
                F.count(F.lit(1)).alias("line_count"),
                F.count_if(~F.col("dq_failed")).cast("bigint").alias("passed_lines"),
                F.count_if(F.col("dq_failed")).cast("bigint").alias("failed_lines"),
            )
            write_batch(per_file, f"{out}/files", batch_id)
        finally:
            flagged.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def file_report(spark: SparkSession, out_root: str) -> DataFrame:
    """Lines, passing and failing lines per processed file, over all batches so far."""
    files = spark.read.parquet(f"{out_root.rstrip('/')}/files")
    return files.groupBy("file_path").agg(
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.sum("passed_lines").cast("bigint").alias("passed_lines"),
        F.sum("failed_lines").cast("bigint").alias("failed_lines"),
    )
