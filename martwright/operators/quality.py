"""Data-quality rules, flagging, splitting and profiling.

A rule is a name and a boolean ``Column`` that is true when a row breaks it.
Rules are evaluated per row with built-in expressions, so flagging is a
narrow (shuffle-free) projection; only rules that reference another table need
a join, which ``references`` prepares.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parse import is_blank
from martwright.operators.joins import left_lookup

# Number of buckets that the copies of one content are spread over.
COPY_BUCKETS = 16


@dataclass(frozen=True)
class Rule:
    """``name`` is reported when ``broken`` is true for a row."""

    name: str
    broken: Column


def not_null(column: str, name: str | None = None) -> Rule:
    """Broken when ``column`` is NULL. Text made of spaces is not NULL."""
    return Rule(name or f"{column}_null", F.col(column).isNull())


def in_domain(column: str, values: Sequence[str], name: str | None = None) -> Rule:
    """Broken when ``column`` is not NULL and not one of ``values`` (exact text)."""
    c = F.col(column)
    return Rule(name or f"{column}_outside_domain", c.isNotNull() & ~c.isin(list(values)))


def references(
    df: DataFrame,
    column: str,
    table: DataFrame,
    key: Column | str,
    flag: str,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add boolean ``flag``: ``column`` is not NULL and equals no ``key`` of ``table``.

    The distinct keys are joined, not collected: a catalog of any size works.
    Use the flag column in a rule with ``Rule(name, F.col(flag))``.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    keys = table.select(key_col.alias(column)).where(F.col(column).isNotNull()).distinct()
    keys = keys.withColumn("_known", F.lit(True))
    joined = left_lookup(df, keys, [column], spread_by=spread_by)
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col("_known").isNull()).drop("_known")


def flag(df: DataFrame, rules: Sequence[Rule], failed: str = "dq_failed", reasons: str = "failed_rules") -> DataFrame:
    """Add ``failed`` (never NULL) and ``reasons``: the names of broken rules,
    comma-joined in rule order, empty text when none is broken."""
    broken = [F.coalesce(r.broken, F.lit(False)) for r in rules]
    any_broken = F.lit(False)
    for b in broken:
        any_broken = any_broken | b
    names = F.concat_ws(",", *[F.when(b, F.lit(r.name)) for r, b in zip(rules, broken)])
    return df.withColumn(failed, any_broken).withColumn(reasons, names)


def split(flagged: DataFrame, failed: str = "dq_failed") -> tuple[DataFrame, DataFrame]:
    """(passed, failed) rows: disjoint, together the whole input."""
    return flagged.where(~F.col(failed)), flagged.where(F.col(failed))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name``, ``null_count`` and ``blank_count``
    (not NULL, but empty or only white space), all from one pass."""
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        aggs.append(F.count_if(is_blank(c)).alias(f"b_{c}"))
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"), F.col(f"b_{c}").alias("blank_count"))
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def duplicate_keys(df: DataFrame, keys: Sequence[str], content: Sequence[str] | None = None) -> DataFrame:
    """Keys held by two or more rows, NULL being one value: ``line_count`` and,
    with ``content``, ``variant_count``, the number of distinct contents.

    Two aggregations with map-side combining: first per key and content, then
    per key; a key repeated a billion times costs no more than its variants. Of the
    content only 96 bits of hashes are shuffled, which tell a key's variants apart.
    """
    keys = list(keys)
    if content is None:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count")).where(F.col("line_count") > 1)
    # Hashes skip NULLs, so that each value comes with whether it is one.
    parts = [p for c in content if c not in keys for p in (F.col(c).isNull(), F.col(c))]
    hashed = df.select(*keys, F.xxhash64(*parts).alias("_long"), F.hash(*parts).alias("_short"))
    per_content = hashed.groupBy(*keys, "_long", "_short").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_content.groupBy(*keys)
        .agg(F.sum("_n").cast("bigint").alias("line_count"), F.count(F.lit(1)).alias("variant_count"))
        .where(F.col("line_count") > 1)
    )


def exact_duplicates(df: DataFrame, content: Sequence[str], source: str) -> DataFrame:
    """Distinct contents occurring two or more times: ``copies`` and the number
    of distinct ``source`` values (``files``) among them.

    Hashes are counted first, and only rows whose hash repeats are compared in full.
    Rows meet the repeated hashes, which are few, in a hash join, so they are never sorted;
    the copies of one content are spread over several tasks there.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*content))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    spread = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(COPY_BUCKETS - 1).cast("bigint")))
    repeated = repeated.select("_hash", spread.alias("_spread")).hint("shuffle_hash")
    dealt = hashed.withColumn("_spread", F.pmod(F.monotonically_increasing_id(), F.lit(COPY_BUCKETS)))
    return (
        dealt.join(repeated, ["_hash", "_spread"], "left_semi")
        .groupBy(*content)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.col(source)).alias("files"))
        .where(F.col("copies") > 1)
    )


def quality_summary(
    flagged: DataFrame,
    rules: Sequence[Rule],
    unique_key: str,
    null_columns: Sequence[str],
    count_rule: str,
    count_alias: str,
    failed: str = "dq_failed",
) -> DataFrame:
    """The nine quality counters in one row, from one job.

    Counting per ``unique_key`` first gives the duplicated-key count and all the
    row counters in a single shuffle with map-side combining, and no cross join.
    Empty input gives zeros.
    """
    by_name = {r.name: F.coalesce(r.broken, F.lit(False)) for r in rules}
    per_key = flagged.groupBy(unique_key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in null_columns],
        F.count_if(by_name[count_rule]).alias("_invalid"),
        F.count_if(~F.col(failed)).alias("_passed"),
        F.count_if(F.col(failed)).alias("_failed"),
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_key.agg(
        total("_rows").alias("total_rows"),
        *[total(f"_null_{c}").alias(f"null_{c}") for c in null_columns],
        F.count_if(F.col("_rows") > 1).cast("bigint").alias(f"duplicate_{unique_key}s"),
        total("_invalid").alias(count_alias),
        total("_passed").alias("passed_rows"),
        total("_failed").alias("failed_rows"),
    )
