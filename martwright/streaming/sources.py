"""Streaming readers for order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.schema import LINE_COLUMNS, LINE_SCHEMA, RAW_LINE_SCHEMA


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw order lines (ten text columns and ``source_file``) from Parquet files
    appearing in ``folder``, oldest file first, at most ``max_files_per_trigger``
    files per micro-batch."""
    return (
        spark.readStream.schema(RAW_LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def landing_csv_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Landing CSV files under ``root/date=*/channel=*/`` as they arrive, with
    each line's file as ``source_file``; headers are checked per file."""
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .csv(f"{root.rstrip('/')}/date=*/channel=*/*.csv")
    )
    return lines.select(*LINE_COLUMNS, F.col("_metadata.file_path").alias("source_file"))
