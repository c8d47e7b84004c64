"""Versioned Parquet tables.

Parquet has no ``UPDATE`` or ``MERGE``, and a plan must never overwrite the files it reads. A table
that changes (catalogue, deal table, cleaned history) is therefore a folder of immutable versions
``v=<n>`` plus a small log table naming each published version. Publishing writes the new version
completely first and only then appends its log row, so readers see either the old version or the
whole new one.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrine.session import run_dir

_LOG_SCHEMA = "version BIGINT, path STRING, rows BIGINT, published_at TIMESTAMP_NTZ"
_last_version = [0]
_version_lock = threading.Lock()


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows before its first write. A table that exists but can't be
    read is an error, never taken for an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _next_version() -> int:
    with _version_lock:
        v = max(time.time_ns() // 1000, _last_version[0] + 1)
        _last_version[0] = v
        return v


class VersionedTable:
    """A table published as immutable versions under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")
        self.log_path = f"{self.base}/_log"

    def log(self) -> DataFrame:
        """The published versions, one row each."""
        return read_or_empty(self.spark, self.log_path, _LOG_SCHEMA)

    def latest_version(self) -> int | None:
        """Number of the newest published version, or None."""
        row = self.log().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def latest(self, schema: str | StructType | None = None) -> DataFrame | None:
        """The newest published version, or None when nothing was published."""
        v = self.latest_version()
        if v is None:
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.base}/v={v}")

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it as read back from storage.

        Version numbers are microsecond timestamps made strictly increasing within the process, so
        publishing needs no read of the log first; the newest version is the largest number.
        """
        v = _next_version()
        path = f"{self.base}/v={v}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path) if not partition_by else self.spark.read.parquet(path)
        entry = self.spark.createDataFrame([(v, path, None, dt.datetime.now())], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return written.select(*df.columns)


class PartitionedTable:
    """A table whose partitions are replaced one by one, for changes that touch a few of them.

    Version ``n`` of a partition lies in ``v=<n>/<column>=<value>``. A log names the versions; the newest of
    each partition counts. Files of other partitions are neither read nor written by a change, and a reader
    that began before it still finds the files it knows.
    """

    def __init__(self, spark: SparkSession, base: str, column: str, schema: str | StructType):
        self.spark, self.base, self.column = spark, base.rstrip("/"), column
        stored = spark.createDataFrame([], schema).schema
        self.columns = stored.names
        self.schema = StructType([*stored, StructField("v", LongType()), StructField(column, StringType())])

    def partitions(self) -> dict[str, int]:
        """The newest version of each partition, by the text of its value."""
        log = read_or_empty(self.spark, f"{self.base}/_log", "value STRING, version BIGINT")
        return {r["value"]: r["version"] for r in log.groupBy("value").agg(F.max("version").alias("version")).collect()}

    def read(self, values: Iterable[object] | None = None) -> DataFrame:
        """The rows of the given partitions (default: all), from those partitions' files alone."""
        known = self.partitions()
        wanted = known if values is None else {str(v) for v in values} & known.keys()
        paths = [f"{self.base}/v={known[v]}/{self.column}={v}" for v in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schema).select(*self.columns)
        return self.spark.read.schema(self.schema).option("basePath", self.base).parquet(*paths).select(*self.columns)

    def replace(self, rows: DataFrame, values: Iterable[object] | None = None) -> list[str]:
        """Write ``rows``, which hold ``column`` too, as the new content of the partitions they belong to;
        returns those partitions. A caller that knows them already names them in ``values``."""
        version = _next_version()
        path = f"{self.base}/v={version}"
        rows.select(*self.columns, F.col(self.column).cast("string").alias(self.column)).write.partitionBy(self.column).parquet(path)
        if values is None:
            values = [r[0] for r in read_or_empty(self.spark, path, f"{self.column} STRING").distinct().collect()]
        entries = [(str(v), version) for v in values]
        self.spark.createDataFrame(entries, "value STRING, version BIGINT").coalesce(1).write.mode("append").parquet(f"{self.base}/_log")
        return sorted(v for v, _ in entries)


def publish_version(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str] | None = None, base: str | None = None) -> DataFrame:
    """Publish ``df`` as a new version of ``table`` under ``base`` (default: a fresh run folder)."""
    folder = base or run_dir(spark, table)
    return VersionedTable(spark, f"{folder}/{table}" if base is None else folder).publish(df, partition_by)
