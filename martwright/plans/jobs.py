"""The warehouse's batch jobs: the quality job, the star build, the end-to-end
refresh, and file round trips. These are the only plans that write.

Each job takes explicit input and output locations and refuses an output that
overlaps an input (Spark would delete the input before reading it). Every
table is replaced as a whole, so a rerun after a stop at any point ends with
the same tables as one uninterrupted run. The ``(spark, root)`` functions at
the end run a job into a fresh folder under the session's checkpoint root and
return its report.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import path_segment
from martwright.operators.quality import Rule, quality_summary
from martwright.plans import retail
from martwright.plans.retail import WAREHOUSE_SQL
from martwright.schema import CONFORMED_SCHEMA, LINE_COLUMNS, LINE_SCHEMA
from martwright.session import scratch_path
from martwright.sources.inputs import RetailInputs
from martwright.sources.landing import landing_lines_with_source, read_landing, write_landing
from martwright.sources.publish import TableSource, publish_tables, published_manifest, read_published
from martwright.sources.tables import ensure_disjoint, read_table, row_counts, stored, write_split, write_table

STAR_TABLES = ["dim_date", "dim_store", "dim_product", "dim_customer", "fact_sales"]


def quality_counters(flagged: DataFrame) -> DataFrame:
    """The nine counters of the quality job over flagged lines."""
    return quality_summary(
        flagged,
        retail.quality_rules_on_flags(),
        unique_key="order_id",
        null_columns=retail.REQUIRED_COLUMNS,
        count_rule="product_id_unknown",
        count_alias="invalid_product_ids",
    )


def run_quality(
    spark: SparkSession,
    lines: DataFrame,
    products: DataFrame,
    staging_path: str,
    quarantine_path: str,
    report_path: str,
    inputs: Iterable[str],
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Split raw lines into staging (ten text columns) and quarantine (plus
    ``source_file`` and ``failed_rules``), both replaced even when empty, and
    write the nine counters. ``extra_rules`` quarantine more lines after the
    five standard rules. Returns the counters as read back."""
    ensure_disjoint([staging_path, quarantine_path, report_path], inputs)
    # Each output scans the input for the columns it needs; keeping all flagged
    # lines between them would copy the whole input to the executors' disks.
    flagged = retail.flag_lines(lines, products, extra_rules)
    write_split(retail.staged_lines(flagged), retail.quarantined_lines(flagged), staging_path, quarantine_path, inputs)
    write_table(quality_counters(flagged), report_path)
    return read_table(spark, report_path)


def star_tables(staged: DataFrame) -> dict[str, TableSource]:
    """What a star build publishes from staged lines.

    Dimensions and fact come from the same conformed lines and the same daily
    snapshots of price and spend. These are published first, so each is computed
    once, later tables read only the columns they need, and later reports can use them.
    """

    def build(function, *sources: str) -> TableSource:
        return lambda paths: function(*[staged.sparkSession.read.parquet(paths[name]) for name in sources])

    return {
        "conformed_lines": retail.conform(staged),
        "daily_price": build(retail.daily_min_price, "conformed_lines"),
        "daily_spend": build(retail.daily_spend, "conformed_lines"),
        "dim_date": build(retail.date_dimension, "conformed_lines"),
        "dim_store": build(retail.store_dimension, "conformed_lines"),
        "dim_product": build(retail.product_versions, "daily_price"),
        "dim_customer": build(retail.customer_versions, "daily_spend"),
        "fact_sales": build(
            lambda lines, price, spend: retail.fact_sales(lines, daily_price=price, spend=spend), "conformed_lines", "daily_price", "daily_spend"
        ),
    }


def run_star_build(
    spark: SparkSession,
    staged: DataFrame,
    star_root: str,
    inputs: Iterable[str],
) -> tuple[str, dict[str, int]]:
    """Build the five star tables from staged lines and publish them together (see
    ``sources.publish``). Returns the version and the row counts of the five."""
    version, counts = publish_tables(spark, star_tables(staged), star_root, inputs)
    return version, {name: counts[name] for name in STAR_TABLES}


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def run_refresh(spark: SparkSession, source: RetailInputs, out_root: str) -> DataFrame:
    """Quality job, then star build from the staging table this run wrote.

    Returns one row per written table with its row count.
    """
    return _refresh(spark, source.order_lines(), source.products(), out_root, source.input_paths())


def run_landing_refresh(spark: SparkSession, landing_root: str, products: DataFrame, out_root: str, inputs: Iterable[str] = ()) -> DataFrame:
    """``run_refresh`` on the lines of all landing files under ``landing_root``.

    All headers are checked before any table is replaced, so a file with a wrong one
    leaves the tables of the last run as they were. The files are parsed once, into an
    intermediate table that every later step reads. Quarantined lines name their file.
    """
    inputs = [*inputs, landing_root]
    ensure_disjoint([out_root], inputs)
    lines = stored(landing_lines_with_source(spark, landing_root), "landed_lines")
    return _refresh(spark, lines, products, out_root, inputs)


def _refresh(spark: SparkSession, lines: DataFrame, products: DataFrame, out_root: str, inputs: list[str]) -> DataFrame:
    out = out_root.rstrip("/")
    ensure_disjoint([out], inputs)
    run_quality(spark, lines, products, f"{out}/staging", f"{out}/quarantine", f"{out}/quality_report", inputs)
    staged = read_table(spark, f"{out}/staging", LINE_SCHEMA)
    _, star_counts = run_star_build(spark, staged, f"{out}/star", inputs + [f"{out}/staging"])
    split_counts = row_counts({"staging": spark.read.parquet(f"{out}/staging"), "quarantine": spark.read.parquet(f"{out}/quarantine")})
    return split_counts.unionByName(_counts_frame(spark, star_counts))


# ----------------------------------------------------- (spark, root) entry points


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the quality job on ``root``'s order lines into a fresh folder; return the nine counters."""
    src = RetailInputs(spark, root)
    out = scratch_path(spark, "quality_job")
    return run_quality(
        spark, src.order_lines(), src.products(), f"{out}/staging", f"{out}/quarantine", f"{out}/report", src.input_paths()
    )


def star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the star from ``root``'s passing lines; return the five row counts."""
    src = RetailInputs(spark, root)
    staged = retail.staged_lines(retail.flag_lines(src.order_lines(), src.products()))
    _, counts = run_star_build(spark, staged, scratch_path(spark, "star_build"), src.input_paths())
    return _counts_frame(spark, counts)


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Quality job then star build, end to end; return the seven row counts."""
    return run_refresh(spark, RetailInputs(spark, root), scratch_path(spark, "warehouse_refresh"))


def star_publish_atomic(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star twice to one location and show what a reader sees:
    the newest complete version's tables, row counts and version id."""
    src = RetailInputs(spark, root)
    staged = retail.staged_lines(retail.flag_lines(src.order_lines(), src.products()))
    location = scratch_path(spark, "star_publish")
    run_star_build(spark, staged, location, src.input_paths())
    run_star_build(spark, staged, location, src.input_paths())
    visible = read_published(spark, location)
    manifest = published_manifest(spark, location).select("table_name", "row_count", "version")
    checked = [visible[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read")) for name in STAR_TABLES]
    read_counts = checked[0]
    for df in checked[1:]:
        read_counts = read_counts.unionByName(df)
    return manifest.join(read_counts, "table_name")


def table_round_trip(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write the conformed lines as a whole table and read them back with their declared schema."""
    src = RetailInputs(spark, root)
    conformed = retail.conform(retail.staged_lines(retail.flag_lines(src.order_lines(), src.products())))
    path = f"{scratch_path(spark, 'table_round_trip')}/conformed_orders"
    write_table(conformed, path, fmt, inputs=src.input_paths())
    return read_table(spark, path, CONFORMED_SCHEMA, fmt)


def _landing_root_from(spark: SparkSession, root: str) -> str:
    src = RetailInputs(spark, root)
    lines = src.order_lines().select(
        *LINE_COLUMNS,
        path_segment("source_file", "date").alias("folder_date"),
        path_segment("source_file", "channel").alias("folder_channel"),
    )
    landing = f"{scratch_path(spark, 'landing')}/landing"
    write_landing(lines, landing, inputs=src.input_paths())
    return landing


def landing_write(spark: SparkSession, root: str) -> DataFrame:
    """Write every order line to a landing zone by its source folders; return what reads back."""
    return read_landing(spark, _landing_root_from(spark, root))


def landing_read(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing zone (written from ``root``'s order lines) into one all-text table."""
    return read_landing(spark, _landing_root_from(spark, root))


QUALITY_JOB_SQL = WAREHOUSE_SQL + """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
       count(*) FILTER (WHERE store_id IS NULL) AS null_store_id,
       (SELECT count(*) FROM (SELECT order_id FROM order_lines GROUP BY order_id HAVING count(*) > 1)) AS duplicate_order_ids,
       count(*) FILTER (WHERE failed_rules LIKE '%product_id_unknown%') AS invalid_product_ids,
       count(*) FILTER (WHERE NOT dq_failed) AS passed_rows,
       count(*) FILTER (WHERE dq_failed) AS failed_rows
FROM flagged
"""

STAR_BUILD_SQL = WAREHOUSE_SQL + """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""

WAREHOUSE_REFRESH_SQL = STAR_BUILD_SQL + """
UNION ALL SELECT 'staging', count(*) FROM staged
UNION ALL SELECT 'quarantine', count(*) FROM quarantined
"""

TABLE_ROUND_TRIP_SQL = WAREHOUSE_SQL + "SELECT * FROM conformed"

_LANDED = ", ".join(f"nullif({c}, '') AS {c}" for c in LINE_COLUMNS)

LANDING_WRITE_SQL = f"""
SELECT {_LANDED},
       regexp_extract(source_file, '(^|/)date=([^/]*)', 2) AS folder_date,
       regexp_extract(source_file, '(^|/)channel=([^/]*)', 2) AS folder_channel
FROM order_lines
"""

LANDING_READ_SQL = LANDING_WRITE_SQL
