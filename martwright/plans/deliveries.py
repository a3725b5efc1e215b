"""What senders delivered: corrections of earlier lines, and files that arrived incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parse import is_blank
from martwright.operators.joins import left_lookup
from martwright.plans.quality_reports import header_ok
from martwright.plans.warehouse import Warehouse
from martwright.schema import LINE_COLUMNS


def without_superseded(lines: DataFrame, key: str, at: str, correcting: str) -> DataFrame:
    """``lines`` but those with a later correction of the same ``key``.

    A line is superseded if a line with the same ``key`` and true ``correcting`` has
    a later ``at``. NULL in ``at`` is earlier than any time. NULL and blank keys match
    nothing; their lines are spread over tasks, not gathered. Only the latest
    correction of each key is compared, however often it was corrected. These are far
    fewer than the lines, so a hash join finds them without sorting the lines.
    """
    own = lines.withColumn("_key", F.when(~is_blank(key), F.col(key)))
    latest = own.where(F.col(correcting) & F.col("_key").isNotNull()).groupBy("_key").agg(F.max(at).alias("_corrected"))
    compared = left_lookup(own, latest.hint("shuffle_hash"), ["_key"], spread_by=[at])
    kept = F.col("_corrected").isNull() | F.coalesce(F.col(at) >= F.col("_corrected"), F.lit(False))
    return compared.where(kept).select(*lines.columns)


def order_corrections(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw order lines without those that a later correction file replaces."""
    w = warehouse or Warehouse(spark, root)
    landed = w.landing_files.groupBy(F.col("file_path").alias("source_file")).agg(F.max("landed_at").alias("_landed"))
    notes = w.delivery_notes.groupBy(F.col("file_path").alias("source_file")).agg(F.max(F.col("kind") == "correction").alias("_noted"))
    files = landed.join(notes, "source_file", "left").withColumn("_correcting", F.coalesce("_noted", F.lit(False))).drop("_noted")
    timed = left_lookup(w.lines, files, ["source_file"], spread_by=["order_id"])
    kept = without_superseded(timed.withColumn("_correcting", F.coalesce("_correcting", F.lit(False))), "order_id", "_landed", "_correcting")
    return kept.select(*LINE_COLUMNS, "source_file")


ORDER_CORRECTIONS_SQL = r"""
WITH landed AS (SELECT file_path, max(landed_at) AS landed_at FROM landing_files GROUP BY file_path),
latest AS (
  SELECT order_id, max(landed_at) AS corrected_at
  FROM order_lines JOIN landed ON source_file = file_path
  WHERE source_file IN (SELECT file_path FROM delivery_notes WHERE kind = 'correction') AND regexp_matches(order_id, '\S')
  GROUP BY order_id)
SELECT l.* FROM order_lines l
LEFT JOIN landed ON source_file = file_path
LEFT JOIN latest c ON l.order_id = c.order_id
WHERE corrected_at IS NULL OR landed_at >= corrected_at
"""


def landing_volume_check(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines and bytes that senders noted for each landing file against what was loaded from it.

    One row for each file that is listed, noted or has lines. A file's bytes are those
    of its header and lines as a sender counts them, without quotes.
    """
    w = warehouse or Warehouse(spark, root)
    size = F.lit(len(LINE_COLUMNS)).cast("bigint")
    for c in LINE_COLUMNS:
        size = size + F.coalesce(F.octet_length(c), F.lit(0))
    loaded = w.lines.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("lines"), F.sum(size).alias("bytes"))
    listed = w.landing_files.select("file_path", header_ok("header").alias("header_ok"), (F.coalesce(F.octet_length("header"), F.lit(0)) + 1).alias("header_bytes"))
    noted = w.delivery_notes.select("file_path", "batch_id", F.col("line_count").alias("sent_lines"), F.col("byte_size").alias("sent_bytes"))
    # Each table has one row for a file, so grouping their rows together joins them in one shuffle.
    together = loaded.unionByName(listed, allowMissingColumns=True).unionByName(noted, allowMissingColumns=True)
    files = together.groupBy("file_path").agg(*[F.max(c).alias(c) for c in together.columns if c != "file_path"])
    lines = F.coalesce("lines", F.lit(0))
    counted = files.withColumn("loaded_lines", lines).withColumn("loaded_bytes", F.col("header_bytes") + F.coalesce("bytes", F.lit(0)))
    below, above = (
        F.coalesce(compare("lines"), F.lit(False)) | F.coalesce(compare("bytes"), F.lit(False))
        for compare in (lambda c: F.col(f"loaded_{c}") < F.col(f"sent_{c}"), lambda c: F.col(f"loaded_{c}") > F.col(f"sent_{c}"))
    )
    status = (
        F.when(F.col("header_bytes").isNull() & (F.col("loaded_lines") == 0), "missing")
        .when(F.col("sent_lines").isNull() & F.col("sent_bytes").isNull(), "unannounced")
        .when(below, "truncated")
        .when(above, "excess")
        .otherwise("complete")
    )
    return counted.select("file_path", "batch_id", "header_ok", "sent_lines", "loaded_lines", "sent_bytes", "loaded_bytes", status.alias("status"))


LANDING_VOLUME_CHECK_SQL = rf"""
WITH loaded AS (
  SELECT source_file AS file_path, count(*) AS lines,
         CAST(sum({len(LINE_COLUMNS)} + {" + ".join(f"coalesce(strlen({c}), 0)" for c in LINE_COLUMNS)}) AS BIGINT) AS bytes
  FROM order_lines GROUP BY source_file),
listed AS (
  SELECT file_path, coalesce(strlen(header), 0) + 1 AS header_bytes,
         coalesce(list_transform(string_split(header, ','), lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g')))
                  = {LINE_COLUMNS}, false) AS header_ok
  FROM landing_files),
files AS (
  SELECT file_path, batch_id, header_ok, line_count AS sent_lines, coalesce(lines, 0) AS loaded_lines,
         byte_size AS sent_bytes, header_bytes + coalesce(bytes, 0) AS loaded_bytes, header_bytes
  FROM loaded FULL JOIN listed USING (file_path) FULL JOIN delivery_notes USING (file_path))
SELECT * EXCLUDE (header_bytes),
       CASE WHEN header_bytes IS NULL AND loaded_lines = 0 THEN 'missing'
            WHEN sent_lines IS NULL AND sent_bytes IS NULL THEN 'unannounced'
            WHEN loaded_lines < sent_lines OR loaded_bytes < sent_bytes THEN 'truncated'
            WHEN loaded_lines > sent_lines OR loaded_bytes > sent_bytes THEN 'excess'
            ELSE 'complete' END AS status
FROM files
"""
