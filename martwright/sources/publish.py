"""All-or-nothing publication of a set of tables.

Tables are written into a new version folder that no reader knows about yet.
Only when every table is complete is a manifest for that version written, as a
new folder of its own (object stores and HDFS both create a new path
atomically enough for this: Spark commits it with a final ``_SUCCESS``).
Readers open the newest complete manifest, so they see either every table of
the old version or every table of the new one, never a mix. Nothing is
overwritten in place; a ``Publisher`` removes its old versions as it goes.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.sources.tables import ensure_disjoint, read_table, write_table

_MANIFEST = "table_name string, path string, format string, row_count bigint, tables int, columns string"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Overwrite ``path`` with ``df`` and return its row count, measured during the write."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt)
    return int(obs.get["rows"])


TableSource = DataFrame | Callable[[dict[str, str]], DataFrame]


def publish_tables(
    spark: SparkSession, tables: Mapping[str, TableSource], root: str, inputs: Iterable[str] = (), fmt: str = "parquet"
) -> tuple[str, dict[str, int]]:
    """Write ``tables`` as one new version under ``root`` and publish it.

    Tables are written in order. A table given as a function receives the
    paths written so far and returns its DataFrame, so a later table can be
    built from earlier ones read back from storage (which also cuts lineage).
    The manifest keeps each table's schema, so CSV tables read back with their
    types. Returns the version id and each table's row count. If a table fails,
    what was written of this version is removed again.
    """
    root = root.rstrip("/")
    ensure_disjoint([root], inputs)
    version = new_version()
    try:
        return version, _write_version(spark, tables, root, version, fmt)
    except BaseException:
        _remove_version(spark, root, version)
        raise


def _write_version(spark: SparkSession, tables: Mapping[str, TableSource], root: str, version: str, fmt: str) -> dict[str, int]:
    counts: dict[str, int] = {}
    paths: dict[str, str] = {}
    schemas: dict[str, str] = {}
    for name, source in tables.items():
        path = f"{root}/versions/{version}/{name}"
        df = source(dict(paths)) if callable(source) else source
        counts[name] = write_counted(df, path, fmt)
        paths[name] = path
        schemas[name] = df.schema.json()
    manifest = spark.createDataFrame(
        [(name, paths[name], fmt, counts[name], len(tables), schemas[name]) for name in tables],
        _MANIFEST,
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root}/manifests/version={version}")
    return counts


def _remove_version(spark: SparkSession, root: str, version: str) -> None:
    """Delete a version of this run, its manifest first, so that no reader finds one whose tables are gone."""
    for folder in (f"{root}/manifests/version={version}", f"{root}/versions/{version}"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class Publisher:
    """Publishes one version after the other under ``root`` and keeps the newest ``keep`` of them.

    Older ones are deleted after a new one is complete, so there is always a version to
    read, and the versions that stay are never touched. Only versions that this
    publisher made are deleted, never those of another run.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        if keep < 1:
            raise ValueError("keep at least one version")
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep
        self.versions: list[str] = []

    def publish(self, tables: Mapping[str, TableSource], inputs: Iterable[str] = (), fmt: str = "parquet") -> tuple[str, dict[str, int]]:
        version, counts = publish_tables(self.spark, tables, self.root, inputs, fmt)
        self.versions.append(version)
        while len(self.versions) > self.keep:
            _remove_version(self.spark, self.root, self.versions.pop(0))
        return version, counts


def complete_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The manifest rows of every complete version under ``root``."""
    manifests = spark.read.schema(f"{_MANIFEST}, version string").json(f"{root.rstrip('/')}/manifests")
    complete = manifests.groupBy("version").agg(F.count(F.lit(1)).alias("_n"), F.max("tables").alias("_t")).where(F.col("_n") == F.col("_t"))
    return manifests.join(complete, "version", "left_semi")


def published_manifest(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The manifest rows of ``version``, or of the newest complete one under ``root``."""
    manifests = complete_manifests(spark, root)
    if version is not None:
        return manifests.where(F.col("version") == version)
    return manifests.join(manifests.agg(F.max("version").alias("version")), "version", "left_semi")


def read_published(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """The tables of ``version``, or of the newest complete one under ``root``."""
    rows = published_manifest(spark, root, version).select("table_name", "path", "format", "columns").collect()
    # Manifests written before schemas were kept describe Parquet tables, which know their own.
    schemas = {r["table_name"]: T.StructType.fromJson(json.loads(r["columns"])) if r["columns"] else None for r in rows}
    return {r["table_name"]: read_table(spark, r["path"], schemas[r["table_name"]], r["format"]) for r in rows}
