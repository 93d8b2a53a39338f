"""Spreading rows over tasks: shuffles by key, and joins to a small table about groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks that share one group's rows.
PARTS = 32
# Rows that a task sorts or groups in memory.
TASK_ROWS = 2_000_000


def deal_out(rows: DataFrame, size: int, keys: Sequence[str], ordered: bool = False) -> DataFrame:
    """Shuffle ``rows`` by ``keys``, or by ranges of them, into tasks that fit in memory.

    ``size`` is about the number of rows.  Groupings and windows whose keys
    include ``keys`` then need no further shuffle.  The number of tasks follows
    from the size, since Spark would merge tasks by their compressed bytes, which
    are few for cells in order.
    """
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, size // TASK_ROWS + 1)
    return (rows.repartitionByRange if ordered else rows.repartition)(parts, *keys)


def part_of(rows: DataFrame) -> Column:
    """A part for each row, by a hash of all its columns."""
    return F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int")


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``rows``, with a column ``_part``, to ``groups``, which has a row for each value of ``keys``.

    Without the part, a join by group puts all rows of a group into one task,
    and what is grouped by finer keys afterwards stays there.  Here each group's
    row is copied for every part, so even the largest group spreads over tasks.
    """
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.join(copies, [*keys, "_part"]).drop("_part")
