"""Daily snapshots and type 2 (versioned) histories.

A history is built from a snapshot with one row per key and day. Reducing the
raw rows to that grain first (with map-side partial aggregation) bounds every
later window partition by the number of days a key has, not by how many rows
it has, so a best-selling key is no bigger than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def snapshot(df: DataFrame, keys: Sequence[str], date: str, aggs: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` and ``date`` present, rows with a NULL key or date left out."""
    cond = F.col(date).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys, date).agg(*aggs)


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, alias: str) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the key's rows up to and including this one,
    NULL from the first NULL on."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.count(value).over(w) == F.count(F.lit(1)).over(w)
    return df.withColumn(alias, F.when(known, F.sum(value).over(w)))


def band(value: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """``labels[i]`` for the first ``bounds[i]`` that ``value`` is below; the last label otherwise.

    ``len(labels) == len(bounds) + 1``; lower bounds are inclusive.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs one more label than bounds")
    v = F.col(value) if isinstance(value, str) else value
    expr = None
    for bound, label in zip(bounds, labels):
        expr = F.when(v < F.lit(bound), F.lit(label)) if expr is None else expr.when(v < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def changes(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    tracked: Sequence[str],
    previous_prefix: str = "prev_",
) -> DataFrame:
    """Rows that start a new version: the key's first row, or a row whose tracked
    values differ NULL-safely from the key's previous observed row. Adds the
    previous values as ``prev_<column>`` (NULL on the first row)."""
    w = Window.partitionBy(*keys).orderBy(order)
    has_previous = F.lag(F.lit(1)).over(w).isNotNull()
    out = df.withColumn("_has_prev", has_previous)
    differs = F.lit(False)
    for c in tracked:
        out = out.withColumn(f"{previous_prefix}{c}", F.lag(c).over(w))
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"{previous_prefix}{c}"))
    return out.where(~F.col("_has_prev") | differs).drop("_has_prev")


def close_intervals(
    starts: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str = "valid_to",
    version: str = "version",
) -> DataFrame:
    """Turn version starts into closed intervals: ``end`` is the next start minus
    one day (NULL for the last), ``version`` numbers versions 1, 2, ... within a key,
    and ``is_current`` is 1 for the open version."""
    w = Window.partitionBy(*keys).orderBy(start)
    return (
        starts.withColumn(end, F.date_sub(F.lead(start).over(w), 1))
        .withColumn(version, F.row_number().over(w))
        .withColumn("is_current", F.col(end).isNull().cast("int"))
    )


def mark_versions(
    daily: DataFrame,
    keys: Sequence[str],
    date: str,
    tracked: Sequence[str],
    version: str = "version",
) -> DataFrame:
    """Every snapshot day with the version it belongs to.

    Adds ``_start`` (the day starts a version: the key's first day, or tracked
    values differ NULL-safely from the previous observed day), ``version``
    (1, 2, ... within the key) and ``valid_from`` (the version's first day).
    All three come from one window pass over one partitioning of the snapshot.
    """
    w = Window.partitionBy(*keys).orderBy(date)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.lag(F.lit(1)).over(w).isNull()
    for c in tracked:
        start = start | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    marked = daily.select(*keys, date, *tracked).withColumn("_start", start)
    return marked.withColumn(version, F.sum(F.col("_start").cast("int")).over(running).cast("int")).withColumn(
        "valid_from", F.max(F.when(F.col("_start"), F.col(date))).over(running)
    )


def scd2(
    daily: DataFrame,
    keys: Sequence[str],
    date: str,
    tracked: Sequence[str],
    version: str = "version",
) -> DataFrame:
    """Type 2 history of ``tracked`` over a daily snapshot (one row per key and day).

    A version starts on a key's first day and on each day whose tracked values
    differ NULL-safely from the previous observed day (A, B, A is three
    versions); it lasts until the day before the next one, through days without
    rows. Output: keys, tracked, ``valid_from``, ``valid_to``, ``version``,
    ``is_current``. Both windows share one partitioning and one sort, so the
    whole history costs one shuffle of the snapshot.
    """
    starts = changes(daily.select(*keys, date, *tracked), keys, date, tracked).select(*keys, date, *tracked)
    closed = close_intervals(starts, keys, date, "valid_to", version)
    return closed.withColumnRenamed(date, "valid_from")


def version_days(
    daily: DataFrame,
    keys: Sequence[str],
    date: str,
    tracked: Sequence[str],
    version: str = "version",
) -> DataFrame:
    """Map each snapshot day to its version: keys, ``date``, ``version``, ``valid_from``.

    Within one build every fact row's (key, date) is a snapshot day, so facts
    can find their version with an equi-join on (key, date), which spreads a
    hot key over its days, instead of an interval match per key.
    """
    return mark_versions(daily, keys, date, tracked, version).select(*keys, date, version, "valid_from", *tracked)


def check_history(
    versions: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    version: str,
    surrogate: str,
) -> DataFrame:
    """Count, per natural key, breaks of the type 2 invariants: versions numbered
    1..n by start, each end the day before the next start, only the last open
    and current, adjacent versions different, surrogate keys unique.
    Returns one row per key with ``violation`` true or false."""
    w = Window.partitionBy(*keys).orderBy("valid_from", version)
    dup = Window.partitionBy(surrogate)
    nxt = F.lead("valid_from").over(w)
    same_as_prev = F.lit(True)
    for c in tracked:
        same_as_prev = same_as_prev & F.col(c).eqNullSafe(F.lag(c).over(w))
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    bad = (
        (F.col(version) != F.row_number().over(w))
        | (nxt.isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") != F.date_sub(nxt, 1))))
        | (nxt.isNull() & F.col("valid_to").isNotNull())
        | (F.col("is_current") != F.col("valid_to").isNull().cast("int"))
        | (has_prev & same_as_prev)
        | (F.col(surrogate).isNull())
        | (F.count(F.lit(1)).over(dup) > 1)
    )
    return versions.withColumn("_bad", F.coalesce(bad, F.lit(True))).groupBy(*keys).agg(F.max("_bad").alias("violation"))
