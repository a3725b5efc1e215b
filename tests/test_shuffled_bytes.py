"""Plans that move whole order lines no more often than they must. All rows are made up for the tests."""

from pathlib import Path

from pyspark.sql import functions as F

from martwright.operators.quality import exact_duplicates
from martwright.plans import analytics, star_reports
from martwright.plans.deliveries import without_superseded
from martwright.sources.tables import write_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_keys_are_made_after_the_joins(spark, data_dir):
    before, _, joins = plan(star_reports.fact_sales(spark, f"{data_dir}/sf0.001")).partition("Join")
    assert "md5" in before and "md5" not in joins


def test_tables_are_packed_with_zstandard(spark, workdir):
    write_table(spark.range(3), f"{workdir}/t")
    assert list(Path(workdir).glob("t/*.zstd.parquet"))


def test_only_rows_with_a_repeated_hash_are_compared(spark):
    rows = [("a", None, "f"), ("a", None, "g"), ("a", None, "g"), (None, "a", "f"), ("b", "b", "f")]
    found = exact_duplicates(spark.createDataFrame(rows, "x string, y string, file string"), ["x", "y"], "file")
    assert [tuple(r) for r in found.collect()] == [("a", None, 3, 2)]
    assert "ShuffledHashJoin" in plan(found)


def test_corrections_are_found_without_sorting_the_lines(spark):
    lines = spark.range(9).select(F.col("id").cast("string").alias("order_id"), F.col("id").alias("at"), F.lit(True).alias("correcting"))
    assert "ShuffledHashJoin" in plan(without_superseded(lines, "order_id", "at", "correcting"))


def test_tiers_by_month_read_the_lines_once(spark, data_dir):
    assert plan(analytics.tier_revenue_by_month(spark, f"{data_dir}/sf0.001")).count("order_lines.parquet") == 1
