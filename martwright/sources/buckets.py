"""Tables stored in buckets of their keys, so that an update rewrites only some of them.

Every update writes its buckets into a new folder and then publishes a new list of
which folder holds which bucket. Readers follow the newest list, so they see either all
of an update or nothing of it, and buckets that an update leaves alone keep their files.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.sources.publish import new_version

_LIST = "table_name string, columns string, folders map<int, string>, tables int"
_BUCKET = "_bucket"


class BucketedTables:
    """Several tables with the same ``keys``, each in ``buckets`` buckets under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), list(keys), buckets

    def bucket(self) -> Column:
        """The bucket of a row's keys."""
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def touched(self, df: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``df``."""
        return sorted(r[0] for r in df.select(self.bucket()).distinct().collect())

    def replace(self, tables: Mapping[str, DataFrame], buckets: Iterable[int] | None = None) -> None:
        """Put ``tables`` in the place of ``buckets``, or of everything if none are given.
        They must hold no keys of other buckets, and may be built from what is replaced."""
        version, kept = new_version(), {}
        if buckets is not None:
            replaced = set(buckets)
            kept = {r["table_name"]: {b: f for b, f in r["folders"].items() if b not in replaced} for r in self._newest()}
        rows = []
        for name, df in tables.items():
            path = f"{self.root}/data/{version}/{name}"
            df.withColumn(_BUCKET, self.bucket()).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(path)
            written = self.spark.read.schema(f"{_BUCKET} int").parquet(path).distinct().collect()
            folders = kept.get(name, {}) | {r[0]: f"{path}/{_BUCKET}={r[0]}" for r in written}
            rows.append((name, df.schema.json(), folders, len(tables)))
        self.spark.createDataFrame(rows, _LIST).coalesce(1).write.parquet(f"{self.root}/lists/version={version}")

    def _newest(self) -> list:
        lists = self.spark.read.schema(f"{_LIST}, version string").parquet(f"{self.root}/lists")
        complete = lists.groupBy("version").agg(F.count("*").alias("n"), F.max("tables").alias("t")).where("n = t")
        return lists.join(complete.agg(F.max("version").alias("version")), "version", "left_semi").collect()

    def read(self, buckets: Iterable[int] | None = None) -> dict[str, DataFrame]:
        """All tables as last replaced, or only some of their buckets."""
        wanted = None if buckets is None else set(buckets)
        tables = {}
        for row in self._newest():
            schema = T.StructType.fromJson(json.loads(row["columns"]))
            folders = [f for b, f in sorted(row["folders"].items()) if wanted is None or b in wanted]
            empty = self.spark.createDataFrame([], schema)
            tables[row["table_name"]] = self.spark.read.schema(schema).parquet(*folders) if folders else empty
        return tables
