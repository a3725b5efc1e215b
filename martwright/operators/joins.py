"""Joins that stay correct and balanced at any scale.

* ``left_lookup`` is a left equi-join that never sends all NULL-key rows to one
  task: such rows cannot match, so they get a spread-out salt instead.
* ``as_of_join`` attaches the version valid at a date. It first reduces the
  facts to distinct (key, date) points, resolves those against the versions,
  and only then joins back on (key, date), so a best-selling key with many
  versions never becomes one quadratic task.

Which side is broadcast is left to Spark, which decides from sizes it has measured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of buckets that rows with a NULL join key are spread over.
NULL_KEY_BUCKETS = 512


def _any_null(df: DataFrame, keys: Sequence[str]) -> F.Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | df[k].isNull()
    return cond


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left outer equi-join of ``left`` to ``right`` on ``keys`` (same names on
    both sides). ``right`` must be unique on ``keys``; its other columns are
    appended. NULL keys never match.

    Rows with a NULL key are spread over many tasks by a hash of ``keys`` and
    ``spread_by``, or of all columns of ``left`` if none are named. Name columns
    the plan reads anyway (an id, the rule columns) where ``left`` has others,
    so that the spreading never forces the scan to read more.
    """
    keys = list(keys)
    salt = "_null_salt"
    by = [c for c in spread_by or left.columns if c not in keys]
    spread = F.pmod(F.xxhash64(*keys, *by), F.lit(NULL_KEY_BUCKETS))
    l = left.withColumn(salt, F.when(_any_null(left, keys), spread).otherwise(F.lit(0).cast("bigint")))
    r = right.where(~_any_null(right, keys)).withColumn(salt, F.lit(0).cast("bigint"))
    return l.join(r, keys + [salt], "left").drop(salt)


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    columns: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    strategy: str = "range",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Attach to every fact row the ``columns`` of the version of the same
    ``keys`` whose ``[valid_from, valid_to]`` (``valid_to`` NULL = open) holds
    ``at``. Rows with a NULL key or date, or without a version, get NULLs.

    Versions of one key must not overlap. ``strategy="range"`` resolves points
    with a range condition inside a key; ``strategy="carry"`` sorts points and
    version starts by date within a key and carries the latest start forward,
    which costs the same however many versions a key has.
    """
    keys = list(keys)
    columns = list(columns)
    points = facts.select(*keys, at).where(~_any_null(facts, keys + [at])).distinct()
    vers = versions.select(*keys, F.col(valid_from).alias("_vf"), F.col(valid_to).alias("_vt"), *columns)
    if strategy == "range":
        p = points.alias("p")
        v = vers.alias("v")
        cond = [F.col(f"p.{k}") == F.col(f"v.{k}") for k in keys]
        cond.append(F.col("v._vf") <= F.col(f"p.{at}"))
        cond.append(F.col("v._vt").isNull() | (F.col("v._vt") >= F.col(f"p.{at}")))
        resolved = p.join(v, cond, "inner").select(
            *[F.col(f"p.{k}").alias(k) for k in keys], F.col(f"p.{at}").alias(at), *[F.col(f"v.{c}") for c in columns]
        )
    elif strategy == "carry":
        version_struct = F.struct(F.col("_vt"), *[F.col(c) for c in columns])
        starts = vers.where(F.col("_vf").isNotNull()).select(
            *keys, F.col("_vf").alias(at), F.lit(0).alias("_kind"), version_struct.alias("_version")
        )
        probes = points.select(*keys, at, F.lit(1).alias("_kind"), F.lit(None).cast(starts.schema["_version"].dataType).alias("_version"))
        w = (
            Window.partitionBy(*keys)
            .orderBy(F.col(at), F.col("_kind"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        carried = (
            starts.unionByName(probes)
            .withColumn("_current", F.last("_version", ignorenulls=True).over(w))
            .where(F.col("_kind") == 1)
            .where(F.col("_current").isNotNull())
            .where(F.col("_current._vt").isNull() | (F.col("_current._vt") >= F.col(at)))
        )
        resolved = carried.select(*keys, at, *[F.col(f"_current.{c}").alias(c) for c in columns])
    else:
        raise ValueError(f"unknown as-of strategy {strategy!r}")
    return left_lookup(facts, resolved, keys + [at], spread_by=spread_by)
