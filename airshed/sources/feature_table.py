"""A named, versioned, keyed feature table on plain Parquet.

Layout under ``<path>``::

    _meta/                             a row for each version: name, version, key, event time, order, schema,
                                       description
    data/_version=<n>/_batch=<id>/     one folder per written batch, partitioned by event month

Plain Parquet has no MERGE, so an upsert appends the batch under its own
batch id (rewriting that one folder if the id repeats, so a retried batch
is idempotent), and readers take, per key, the row that is latest under the
table's order columns. Writes therefore cost the size of the batch, not the
size of the table, and the event-month partition lets time filters prune.
``merge`` writes the merged rows as the first batch of a new version, so reads
don't slow down with the number of batches ever written.
"""

from __future__ import annotations

import json
import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed.sources.tables import latest_per_key

MONTH = "_month"
BATCH = "_batch"
VERSION = "_version"
MERGED = "merged"


class FeatureTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def meta_path(self) -> str:
        return f"{self.path}/_meta"

    def data_path(self, version: int) -> str:
        return f"{self.path}/data/{VERSION}={version}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def exists(self) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(self.meta_path))

    def create(self, schema: T.StructType, key: list[str], event_time: str, order: list[str],
               name: str = "", version: int = 1, description: str = "") -> "FeatureTable":
        """Create the table if it is absent; an existing table is left as it is."""
        meta = self.spark.createDataFrame(
            [(name or os.path.basename(self.path), version, json.dumps(key), event_time, json.dumps(order),
              schema.json(), description)],
            "name string, version int, key string, event_time string, order_by string, schema string, "
            "description string")
        meta.coalesce(1).write.mode("ignore").parquet(self.meta_path)
        return self

    def metadata(self) -> dict:
        row = self.spark.read.parquet(self.meta_path).orderBy(F.desc("version")).first()
        return {"name": row["name"], "version": row["version"], "key": json.loads(row["key"]),
                "event_time": row["event_time"], "order": json.loads(row["order_by"]),
                "schema": T.StructType.fromJson(json.loads(row["schema"])), "description": row["description"]}

    def upsert(self, batch: DataFrame, batch_id: str) -> None:
        """Merge a batch: later writes of a key win on read; repeating a batch id changes nothing."""
        meta = self.metadata()
        self._write(batch, meta, meta["version"], batch_id)

    def upsert_groups(self, rows: DataFrame, group: list[str], batch_id: str, most_failures: int = 100) -> DataFrame:
        """Merge groups of rows so that a group that can't be written doesn't keep out the others.

        All groups are written in one job. Where that fails, they are halved by a hash of ``group`` until the bad ones
        stand alone. Returns these with their ``error``; more than ``most_failures`` of them mean that the store rather
        than the data is at fault, and the last error is raised.
        """
        failed, parts = [], [(1, 0)]
        while parts:
            count, part = parts.pop()
            chosen = rows.where(F.pmod(F.xxhash64(*group), F.lit(count)) == part)
            try:
                self.upsert(chosen, f"{batch_id}-{part}-of-{count}")
            except (PySparkException, Py4JJavaError) as error:
                found = chosen.select(*group).distinct().limit(2).collect()
                if not found or len(failed) == most_failures:
                    raise
                if len(found) == 2:
                    parts += [(2 * count, part), (2 * count, part + count)]
                else:
                    failed.append((*found[0], str(error).splitlines()[0]))
        schema = T.StructType([*rows.select(*group).schema.fields, T.StructField("error", T.StringType())])
        return self.spark.createDataFrame(failed, schema)

    def _write(self, batch: DataFrame, meta: dict, version: int, batch_id: str) -> None:
        cols = [f.name for f in meta["schema"].fields]
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in meta["schema"].fields])
        rows = rows.withColumn(MONTH, F.date_format(F.col(meta["event_time"]), "yyyy-MM"))
        target = f"{self.data_path(version)}/{BATCH}={batch_id}"
        rows.select(*cols, MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(target)

    def merge(self) -> int:
        """Write the merged table as a new version and return its number.

        Later reads and upserts start from it, and earlier versions stay readable. The version counts only once all of
        its rows are written; a merge that fails before that changes nothing. No upsert may run at the same time.
        """
        meta = self.metadata()
        version = meta["version"] + 1
        self._write(self.current(), meta, version, MERGED)
        last = self.spark.read.parquet(self.meta_path).where(F.col("version") == meta["version"])
        last.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(self.meta_path)
        return version

    def read_log(self, version: int | None = None) -> DataFrame:
        """All rows written to a version (by default the newest), with the id of their batch."""
        meta = self.metadata()
        path = self.data_path(version or meta["version"])
        fs, jvm = self._fs()
        schema = T.StructType(meta["schema"].fields + [T.StructField(BATCH, T.StringType()),
                                                       T.StructField(MONTH, T.StringType())])
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def current(self, version: int | None = None) -> DataFrame:
        """A version (by default the newest): per key, the row latest under the table's order columns."""
        return self.latest_of(self.read_log(version))

    def latest_of(self, log: DataFrame) -> DataFrame:
        """Of some rows of the log, those that are latest for their key."""
        meta = self.metadata()
        order = [F.col(c).desc() for c in meta["order"]]
        cols = [f.name for f in meta["schema"].fields]
        return latest_per_key(log, meta["key"], order).select(*cols)
