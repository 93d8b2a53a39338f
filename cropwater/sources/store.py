"""Parquet stores: plain writes, and keyed latest-wins merges.

A store is a Parquet folder partitioned by a coarse column (for example the
year of a season or the month of a day).  A merge writes new versions of only
the partitions the batch touches, so a batch's cost is its own size plus the
partitions it lands in, not the whole table.  One write to the store's log then
makes them current: a job that stops earlier leaves the store as it was.

Merges are idempotent: a stored row is replaced only by a row with a later
``loaded_at``, so re-applying a batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "number long, batch string, delivered long, part string, version string"
COMMIT_SCHEMA = pa.schema([("number", pa.int64()), ("batch", pa.string()), ("delivered", pa.int64()), ("part", pa.string()),
                           ("version", pa.string())])
# The folder name that Spark gives a partition without a value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def clustered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Lay rows out so each write task covers a contiguous range of folders.

    Range partitioning on the folder columns followed by finer keys lets a
    large folder value spread over several tasks while each task writes to
    only one or a few folders (about one file per task instead of one per
    task and folder); sorting within tasks gives tight min/max statistics
    on the cluster keys for later filter pushdown.
    """
    keys = [*partition_by, *cluster_by]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: Sequence[str] | None = None,
                   cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` and read it back with its own schema.

    Reading with the written schema keeps partition columns at their
    declared types (inference would turn a bigint key into an int).
    """
    if partition_by and cluster_by:
        df = clustered(df, partition_by, cluster_by)
    write_parquet(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system its path names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None
                         ) -> DataFrame | None:
    """Read a Parquet folder, or None when nothing has been written yet."""
    if not path_exists(spark, path):
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Copies combine map-side.  Rows alike in key and ``order_col`` must be copies:
    each column is picked by itself, which lets Spark aggregate without sorting.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in others])


class VersionedTable:
    """A partitioned Parquet table whose partitions change by commits."""

    def __init__(self, spark: SparkSession, state: str, part_col: str):
        self.spark, self.part_col = spark, part_col
        self.root, self.log = f"{state}/table", f"{state}/commits"
        rows = spark.read.schema(COMMITS).parquet(self.log).collect() if path_exists(spark, self.log) else []
        self.number, self.versions, self.merged = 0, {}, {}
        for row in sorted(rows, key=lambda r: r.number):
            self._apply(*row)

    def _apply(self, number: int, batch: str, delivered: int, part: str, version: str) -> None:
        self.number, self.versions[part], self.merged[batch] = number, version, delivered

    def read(self, schema, parts: list[str] | None = None) -> DataFrame | None:
        """The current rows, of all partitions or of some; None if there are none."""
        wanted = self.versions if parts is None else {p: v for p, v in self.versions.items() if p in parts}
        folders = [f"{self.root}/{self.part_col}={NO_VALUE if part is None else part}/version={version}"
                   for part, version in wanted.items()]
        folders = [folder for folder in folders if path_exists(self.spark, folder)]
        if not folders:
            return None
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*folders).select(*schema.names)

    def commit(self, rows: DataFrame, batch: str, delivered: int, parts: list[str] | None = None) -> None:
        """Write ``rows`` as the new content of ``parts`` (None: of those it has rows for) and make it current."""
        version = uuid.uuid4().hex
        # Rebalancing puts a small partition into one file and splits a large one.
        (rows.withColumn("version", F.lit(version)).hint("rebalance", F.col(self.part_col)).write.mode("append")
         .partitionBy(self.part_col, "version").parquet(self.root))
        if parts is None:
            written = self.spark.read.schema(rows.withColumn("version", F.lit("")).schema).parquet(self.root)
            parts = [r[0] for r in written.where(F.col("version") == version)
                     .select(F.col(self.part_col).cast("string")).distinct().collect()]
        entries = [(self.number + 1, batch, delivered, part, version) for part in parts]
        # As an Arrow table, a few entries are written without starting Python workers.
        table = pa.Table.from_pylist([dict(zip(COMMIT_SCHEMA.names, entry)) for entry in entries], COMMIT_SCHEMA)
        self.spark.createDataFrame(table).coalesce(1).write.mode("append").parquet(self.log)
        for entry in entries:
            self._apply(*entry)


def read_store(spark: SparkSession, path: str, schema: T.StructType, part_col: str, parts: list[str] | None = None) -> DataFrame:
    """The current rows of the store at ``path``, of all partitions or of some; none before its first commit."""
    rows = VersionedTable(spark, path, part_col).read(schema, parts)
    return spark.createDataFrame([], schema) if rows is None else rows


def parts_of(df: DataFrame, part_col: str) -> list[str]:
    """Partitions (calendar periods, so few) that ``df`` has rows for."""
    return [r[0] for r in df.select(F.col(part_col).cast("string")).distinct().collect()]


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], part_col: str,
                 order_col: str = "loaded_at") -> None:
    """Merge ``batch`` into the store at ``path``; later ``order_col`` wins per key.

    Only partitions (values of ``part_col``) present in the batch are read and
    written anew.
    """
    parts = parts_of(batch, part_col)
    if not parts:
        return
    table = VersionedTable(spark, path, part_col)
    stored = table.read(batch.schema, parts)
    merged = batch if stored is None else stored.unionByName(batch)
    # A key's partition follows from the key; grouping by it, too, leaves only plain values to pick.
    latest = latest_by_key(merged, list(dict.fromkeys([*keys, part_col])), order_col)
    table.commit(latest.select(*batch.columns), "merge", 0, parts)


def replace_keys(spark: SparkSession, path: str, rows: DataFrame, affected: DataFrame, keys: Sequence[str],
                 part_col: str, schema: T.StructType) -> None:
    """Replace every stored row whose key is in ``affected`` by ``rows``.

    ``rows`` holds the recomputed rows of the affected keys (keys missing
    from ``rows`` are deleted).  Only partitions holding affected keys are
    written anew.
    """
    parts = parts_of(affected, part_col)
    if not parts:
        return
    table = VersionedTable(spark, path, part_col)
    stored = table.read(schema, parts)
    merged = rows.select(*schema.names)
    if stored is not None:
        kept = stored.join(affected.select(*keys).distinct(), list(keys), "left_anti")
        merged = kept.select(*schema.names).unionByName(merged)
    table.commit(merged, "replace", 0, parts)


LOG_SCHEMA = T.StructType([T.StructField("batch", T.StringType()),
                           T.StructField("applied_at", T.TimestampType())])


def applied_batches(spark: SparkSession, log_path: str) -> set[str]:
    log = read_parquet_or_none(spark, log_path, LOG_SCHEMA)
    if log is None:
        return set()
    return {r[0] for r in log.select("batch").distinct().collect()}


def record_batch(spark: SparkSession, log_path: str, batch_id: str | Sequence[str]) -> None:
    """Append one or several applied batch ids to the log in one commit."""
    ids = [batch_id] if isinstance(batch_id, str) else list(batch_id)
    rows = spark.createDataFrame([(b,) for b in ids], "batch string").withColumn("applied_at", F.current_timestamp())
    rows.coalesce(1).write.mode("append").parquet(log_path)
