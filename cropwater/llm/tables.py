"""Helpers the text operators share: stored intermediate tables, size-checked joins, bucket cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwater.session import work_path

# Largest side that a join may send to every executor.
BROADCAST_BYTES = 32 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered table of a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of the files, not
    the work behind them.
    """
    path = work_path(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Mark a stored table for broadcast if it holds at most ``BROADCAST_BYTES``.

    A larger table is returned as it is and joins by shuffle; the result is
    the same.  ``row_bytes`` is the size of a row in memory, as a number or a
    column.
    """
    held = df.agg(F.sum(F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes)).first()[0] or 0
    return F.broadcast(df) if held <= BROADCAST_BYTES else df


def bucket_cells(members: DataFrame, keys: list[str], member: Column, size: int = 1000) -> DataFrame:
    """Let all members of a bucket meet in pairs without one task holding the bucket.

    ``members`` has a row per bucket (``keys``) and distinct member.  A bucket
    of up to ``size`` members is one cell.  A larger one is dealt into parts of
    about ``size`` members by the hash of ``member``, and each pair of parts is
    a cell, so any two members share at least one cell.  Buckets with one
    member go.  Adds ``cell_a`` and ``cell_b``; group by keys and both.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("bucket_size")).where("bucket_size > 1")
    parts = F.ceil(F.col("bucket_size") / size)
    return (members.join(sizes, keys)
            .withColumn("parts", parts)
            .withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("cell_a", F.least("part", "other"))
            .withColumn("cell_b", F.greatest("part", "other"))
            .drop("bucket_size", "parts", "part", "other"))
