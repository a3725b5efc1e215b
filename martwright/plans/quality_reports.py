"""Reports on the raw order lines: rule outcomes, profiles, duplicates, lineage.

Each function takes a session and the input root and returns a lazy DataFrame.
Every report aggregates with map-side combining before it shuffles, so a hot
value (a best-selling product id, a NULL id, a busy day) costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parse import strict_date, strict_decimal, strict_integer
from martwright.functions.text import clean_text, path_segment
from martwright.operators.joins import left_lookup
from martwright.operators.quality import duplicate_keys, exact_duplicates, in_domain, null_counts
from martwright.plans.retail import WAREHOUSE_SQL
from martwright.plans.warehouse import Warehouse
from martwright.schema import LINE_COLUMNS

# Allowed product ids of the fixed-list check: the texts "1" to "500".
FIXED_PRODUCT_DOMAIN = [str(i) for i in range(1, 501)]


def flagged_rows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every raw line with ``dq_failed`` and the comma-joined names of broken rules."""
    return (warehouse or Warehouse(spark, root)).flagged.select(*LINE_COLUMNS, "source_file", "dq_failed", "failed_rules")


FLAGGED_ROWS_SQL = WAREHOUSE_SQL + "SELECT * FROM flagged"


def staging_rows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines that break no rule, as text, without lineage."""
    return (warehouse or Warehouse(spark, root)).staged


STAGING_ROWS_SQL = WAREHOUSE_SQL + "SELECT * FROM staged"


def quarantine_rows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines that break a rule, with source file and rule names."""
    return (warehouse or Warehouse(spark, root)).quarantined


QUARANTINE_ROWS_SQL = WAREHOUSE_SQL + "SELECT * FROM quarantined"


def quarantine_by_rule(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Failing lines per combination of broken rules."""
    return (warehouse or Warehouse(spark, root)).quarantined.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("line_count"))


QUARANTINE_BY_RULE_SQL = WAREHOUSE_SQL + "SELECT failed_rules, count(*) AS line_count FROM quarantined GROUP BY 1"


def null_profile(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """NULL and blank counts of the ten line columns, in one pass."""
    return null_counts((warehouse or Warehouse(spark, root)).lines, LINE_COLUMNS)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*')) AS blank_count FROM order_lines"
    for c in LINE_COLUMNS
)


def duplicate_order_ids(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Order ids (exact text, NULL as one id) on two or more lines, with how many distinct contents share each."""
    return duplicate_keys((warehouse or Warehouse(spark, root)).lines, ["order_id"], LINE_COLUMNS)


DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, CAST(sum(n) AS BIGINT) AS line_count, count(*) AS variant_count
FROM (SELECT {', '.join(LINE_COLUMNS)}, count(*) AS n FROM order_lines GROUP BY ALL)
GROUP BY order_id HAVING sum(n) > 1
"""


def exact_duplicate_rows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Line contents delivered more than once, with copies and distinct files."""
    return exact_duplicates((warehouse or Warehouse(spark, root)).lines, LINE_COLUMNS, "source_file")


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(LINE_COLUMNS)}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM order_lines GROUP BY ALL HAVING count(*) > 1
"""


def domain_violations(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines per product id text outside the fixed list "1" to "500" (exact text; NULL is not a violation)."""
    rule = in_domain("product_id", FIXED_PRODUCT_DOMAIN)
    return (warehouse or Warehouse(spark, root)).lines.where(rule.broken).groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))


DOMAIN_VIOLATIONS_SQL = """
SELECT product_id, count(*) AS line_count FROM order_lines
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT CAST(i AS VARCHAR) FROM range(1, 501) t(i))
GROUP BY 1
"""


def orphan_product_rows(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Unknown product id texts with their line counts, and whether trimming and
    dropping zero padding or a ``.0`` would make them a catalog id."""
    w = (warehouse or Warehouse(spark, root))
    orphans = (
        w.flagged.where(F.col("failed_rules").contains("product_id_unknown"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    digits = F.regexp_extract("product_id", r"^\s*([0-9]+)(\.0)?\s*$", 1).try_cast("bigint")
    candidates = orphans.withColumn("_id", F.when(F.col("product_id").rlike(r"^\s*[0-9]+(\.0)?\s*$"), digits))
    catalog = w.products.select(F.col("product_id").cast("bigint").alias("_id")).distinct().withColumn("_hit", F.lit(True))
    joined = left_lookup(candidates, catalog, ["_id"])
    return joined.select("product_id", "line_count", F.coalesce(F.col("_hit"), F.lit(False)).alias("repairable"))


ORPHAN_PRODUCT_ROWS_SQL = WAREHOUSE_SQL + r"""
SELECT q.product_id, q.line_count,
       coalesce(TRY_CAST(regexp_extract(q.product_id, '^\s*([0-9]+)(\.0)?\s*$', 1) AS BIGINT)
                IN (SELECT product_id FROM products), false) AS repairable
FROM (SELECT product_id, count(*) AS line_count FROM flagged
      WHERE failed_rules LIKE '%product_id_unknown%' GROUP BY 1) q
"""


_TYPED_COLUMNS = {
    "customer_id": lambda c: strict_integer(c, "bigint"),
    "product_id": lambda c: strict_integer(c, "bigint"),
    "store_id": lambda c: strict_integer(c, "int"),
    "quantity": lambda c: strict_integer(c, "int"),
    "unit_price": lambda c: strict_decimal(c, 12, 2),
    "order_date": strict_date,
}


def unparseable_values(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per typed column: values present, values that would silently become NULL
    when conformed, and how many distinct such texts there are."""
    lines = (warehouse or Warehouse(spark, root)).lines
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(name).alias("text"),
                    (F.col(name).isNotNull() & parse(F.col(name)).isNull()).alias("bad"),
                )
                for name, parse in _TYPED_COLUMNS.items()
            ]
        )
    )
    per_text = (
        lines.select(cells.alias("c"))
        .select("c.*")
        .where(F.col("text").isNotNull())
        # Only bad texts are told apart; all good ones of a column are one group.
        .groupBy("column_name", F.when(F.col("bad"), F.col("text")).alias("text"), "bad")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counted = per_text.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("present"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).cast("bigint").alias("unparseable"),
        F.count_if(F.col("bad")).cast("bigint").alias("distinct_unparseable"),
    )
    names = lines.sparkSession.createDataFrame([(n,) for n in _TYPED_COLUMNS], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("present", "unparseable", "distinct_unparseable")],
    )


def _unparseable_sql() -> str:
    parsed = {
        "customer_id": r"TRY_CAST(regexp_extract(customer_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)",
        "product_id": r"TRY_CAST(regexp_extract(product_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)",
        "store_id": r"TRY_CAST(regexp_extract(store_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)",
        "quantity": r"TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)",
        "unit_price": r"TRY_CAST(regexp_extract(unit_price, '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DECIMAL(12,2))",
        "order_date": r"CAST(try_strptime(regexp_extract(order_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$', 1), '%Y-%m-%d') AS DATE)",
    }
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS present, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {p} IS NULL) AS unparseable, "
        f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {p} IS NULL) AS distinct_unparseable FROM order_lines"
        for c, p in parsed.items()
    ]
    return "\nUNION ALL\n".join(parts)


UNPARSEABLE_VALUES_SQL = _unparseable_sql()


def channel_mismatch(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines whose own channel text differs from their channel folder, and whether cleanup would reconcile them."""
    lines = (warehouse or Warehouse(spark, root)).lines.select("channel", path_segment("source_file", "channel").alias("folder_channel"))
    cleaned = F.regexp_replace(F.lower(F.regexp_replace("channel", r"^\s+|\s+$", "")), " ", "-")
    return (
        lines.where(~F.col("channel").eqNullSafe(F.col("folder_channel")))
        .groupBy("folder_channel", "channel")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .withColumn("same_after_cleanup", F.coalesce(cleaned == F.col("folder_channel"), F.lit(False)))
    )


CHANNEL_MISMATCH_SQL = r"""
SELECT folder_channel, channel, count(*) AS line_count,
       coalesce(replace(lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')), ' ', '-') = folder_channel, false)
         AS same_after_cleanup
FROM (SELECT channel, regexp_extract(source_file, '(^|/)channel=([^/]*)', 2) AS folder_channel FROM order_lines)
WHERE channel IS DISTINCT FROM folder_channel
GROUP BY 1, 2
"""


def late_arriving_lines(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Distribution of days between a line's order date and its date folder."""
    lines = (warehouse or Warehouse(spark, root)).lines
    lag = F.datediff(strict_date(path_segment("source_file", "date")), strict_date("order_date")).cast("int")
    return lines.select(lag.alias("lag_days")).where(F.col("lag_days").isNotNull()).groupBy("lag_days").agg(
        F.count(F.lit(1)).alias("line_count")
    )


LATE_ARRIVING_LINES_SQL = r"""
SELECT CAST(folder_day - order_day AS INTEGER) AS lag_days, count(*) AS line_count
FROM (SELECT
        CAST(try_strptime(regexp_extract(regexp_extract(source_file, '(^|/)date=([^/]*)', 2),
             '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$', 1), '%Y-%m-%d') AS DATE) AS folder_day,
        CAST(try_strptime(regexp_extract(order_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$', 1), '%Y-%m-%d')
             AS DATE) AS order_day
      FROM order_lines)
WHERE folder_day IS NOT NULL AND order_day IS NOT NULL
GROUP BY 1
"""


def catalog_mismatch(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Products whose name or category on lines differs from the catalog, split
    into real differences and case, spacing or Unicode-form noise.

    Lines are first reduced to distinct (product, name, category) texts, so the
    Unicode normalisation runs once per distinct text, not once per line.
    """
    w = (warehouse or Warehouse(spark, root))
    variants = w.lines.groupBy("product_id", "product_name", "category").agg(F.count(F.lit(1)).alias("n"))
    catalog = w.products.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("product_id").cast("bigint").alias("catalog_id"),
        F.col("product_name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
    )
    matched = variants.join(catalog, "product_id", "inner")

    def differs_after_cleanup(a: str, b: str) -> F.Column:
        both_null = F.col(a).isNull() & F.col(b).isNull()
        return ~both_null & F.coalesce(clean_text(a) != clean_text(b), F.lit(True))

    name_exact = ~F.col("product_name").eqNullSafe(F.col("catalog_name"))
    category_exact = ~F.col("category").eqNullSafe(F.col("catalog_category"))
    scored = matched.select(
        "catalog_id",
        "n",
        name_exact.alias("name_exact"),
        category_exact.alias("category_exact"),
        differs_after_cleanup("product_name", "catalog_name").alias("name_cleanup"),
        differs_after_cleanup("category", "catalog_category").alias("category_cleanup"),
    )

    def lines_where(flag: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).cast("bigint")

    per_product = scored.groupBy(F.col("catalog_id").alias("product_id")).agg(
        F.sum("n").cast("bigint").alias("lines"),
        lines_where("name_exact").alias("name_exact"),
        lines_where("name_cleanup").alias("name_cleanup"),
        lines_where("category_cleanup").alias("category_cleanup"),
        lines_where("category_exact").alias("_category_exact"),
    )
    return per_product.where((F.col("name_exact") > 0) | (F.col("_category_exact") > 0)).drop("_category_exact")


CATALOG_MISMATCH_SQL = r"""
SELECT product_id, lines, name_exact, name_cleanup, category_cleanup FROM (
  SELECT p.product_id, count(*) AS lines,
         count(*) FILTER (WHERE l.product_name IS DISTINCT FROM p.product_name) AS name_exact,
         count(*) FILTER (WHERE l.category IS DISTINCT FROM p.category) AS category_exact,
         count(*) FILTER (WHERE NOT (l.product_name IS NULL AND p.product_name IS NULL)
             AND coalesce(lower(regexp_replace(nfc_normalize(l.product_name), '^\s+|\s+$', '', 'g'))
                          <> lower(regexp_replace(nfc_normalize(p.product_name), '^\s+|\s+$', '', 'g')), true))
           AS name_cleanup,
         count(*) FILTER (WHERE NOT (l.category IS NULL AND p.category IS NULL)
             AND coalesce(lower(regexp_replace(nfc_normalize(l.category), '^\s+|\s+$', '', 'g'))
                          <> lower(regexp_replace(nfc_normalize(p.category), '^\s+|\s+$', '', 'g')), true))
           AS category_cleanup
  FROM order_lines l JOIN products p ON l.product_id = CAST(p.product_id AS VARCHAR)
  GROUP BY p.product_id)
WHERE name_exact > 0 OR category_exact > 0
"""


def quality_by_day(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines, passing and failing lines, and fail rate per date and channel folder."""
    flagged = (warehouse or Warehouse(spark, root)).flagged
    out = (
        flagged.select(
            path_segment("source_file", "date").alias("folder_date"),
            path_segment("source_file", "channel").alias("folder_channel"),
            "dq_failed",
        )
        .groupBy("folder_date", "folder_channel")
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.count_if(~F.col("dq_failed")).cast("bigint").alias("passed_lines"),
            F.count_if(F.col("dq_failed")).cast("bigint").alias("failed_lines"),
        )
    )
    return out.withColumn("fail_rate", (F.col("failed_lines") / F.col("total_lines")).cast("double"))


QUALITY_BY_DAY_SQL = WAREHOUSE_SQL + """
SELECT regexp_extract(source_file, '(^|/)date=([^/]*)', 2) AS folder_date,
       regexp_extract(source_file, '(^|/)channel=([^/]*)', 2) AS folder_channel,
       count(*) AS total_lines,
       count(*) FILTER (WHERE NOT dq_failed) AS passed_lines,
       count(*) FILTER (WHERE dq_failed) AS failed_lines,
       CAST(count(*) FILTER (WHERE dq_failed) AS DOUBLE) / count(*) AS fail_rate
FROM flagged GROUP BY 1, 2
"""


def unsold_products(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Catalog products that no passing line sold (exact decimal id text)."""
    w = (warehouse or Warehouse(spark, root))
    sold = w.staged.select("product_id").distinct()
    products = w.products.withColumn("_text", F.col("product_id").cast("string"))
    return products.join(sold, products["_text"] == sold["product_id"], "left_anti").select(
        products["product_id"], "product_name", "category", "launched_on"
    )


UNSOLD_PRODUCTS_SQL = WAREHOUSE_SQL + """
SELECT product_id, product_name, category, launched_on FROM products
WHERE CAST(product_id AS VARCHAR) NOT IN (SELECT product_id FROM staged)
"""


def landing_lineage(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines and passing lines per listed landing file (files without lines
    included), plus one row for lines whose file is not listed."""
    w = (warehouse or Warehouse(spark, root))
    per_file = w.flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(~F.col("dq_failed")).alias("_passed")
    )
    files = w.landing_files.select("file_path", "folder_date", "folder_channel")
    joined = files.join(per_file, files["file_path"] == per_file["source_file"], "full")
    return joined.groupBy("file_path", "folder_date", "folder_channel").agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce(F.sum("_passed"), F.lit(0)).cast("bigint").alias("passed_lines"),
    )


LANDING_LINEAGE_SQL = WAREHOUSE_SQL + """
SELECT f.file_path, f.folder_date, f.folder_channel,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS line_count, CAST(coalesce(sum(p.passed), 0) AS BIGINT) AS passed_lines
FROM landing_files f
FULL JOIN (SELECT source_file, count(*) AS n, count(*) FILTER (WHERE NOT dq_failed) AS passed
           FROM flagged GROUP BY 1) p ON f.file_path = p.source_file
GROUP BY 1, 2, 3
"""

# The header every landing file should carry, in order.
_EXPECTED_HEADER = LINE_COLUMNS


def header_ok(header: str) -> F.Column:
    """Whether a header line names the ten columns in order, whatever its case and the white space around names."""
    names = F.transform(F.split(F.col(header), ","), lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")))
    return F.coalesce(names == F.array(*[F.lit(c) for c in _EXPECTED_HEADER]), F.lit(False))


def landing_file_audit(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Landing files with a wrong header, no lines, or arrival more than a day after their folder date."""
    w = (warehouse or Warehouse(spark, root))
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("landed_at")) / 86400).cast("int"))
    late_days = F.datediff(landed_day, strict_date("folder_date")).cast("int")
    with_lines = w.lines.select(F.col("source_file").alias("file_path")).distinct().withColumn("_has_lines", F.lit(True))
    files = w.landing_files.select("file_path", header_ok("header").alias("header_ok"), late_days.alias("late_days"))
    audited = left_lookup(files, with_lines, ["file_path"]).withColumn("empty", F.col("_has_lines").isNull())
    problem = ~F.col("header_ok") | F.col("empty") | F.coalesce(F.col("late_days") > 1, F.lit(False))
    return audited.where(problem).select("file_path", "header_ok", "empty", "late_days")


LANDING_FILE_AUDIT_SQL = r"""
SELECT file_path, header_ok, empty, late_days FROM (
  SELECT f.file_path,
         coalesce(list_transform(string_split(f.header, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g')))
                  = ['order_id','customer_id','product_id','product_name','category','store_id','channel',
                     'quantity','unit_price','order_date'], false) AS header_ok,
         f.file_path NOT IN (SELECT source_file FROM order_lines) AS empty,
         CAST(CAST(timezone('UTC', f.landed_at) AS DATE)
              - CAST(try_strptime(f.folder_date, '%Y-%m-%d') AS DATE) AS INTEGER) AS late_days
  FROM landing_files f)
WHERE NOT header_ok OR empty OR coalesce(late_days > 1, false)
"""


def landing_preview(spark: SparkSession, root: str, rows: int = 5, warehouse: Warehouse | None = None) -> DataFrame:
    """The schema (printed) and ``rows`` arbitrary complete raw lines."""
    lines = (warehouse or Warehouse(spark, root)).lines
    print(lines.schema.treeString())
    return lines.limit(rows)
