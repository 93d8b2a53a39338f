"""Exact linearly interpolated quantiles without buffering whole groups.

Spark's ``percentile`` keeps every distinct value of a group in one task,
so a group holding a large share of the data (one very large AOI) would
have to fit in one executor.  Here the exact quantile is found in two
passes that keep every intermediate small:

1. ``percentile_approx`` (a mergeable sketch with rank error at most
   ``k / accuracy``) gives per group a value interval ``[lo, hi]`` that
   certainly contains the two order statistics the quantile interpolates
   between; groups of at most ``accuracy`` values simply take their min
   and max.
2. Every row outside the interval only adds to a count of values below
   ``lo`` (combined map-side); rows inside are counted per distinct value.
   Rows meet their group's interval in many tasks, so a large group spreads.
   The few candidates per group (about ``8 k / accuracy`` ranks, ties
   merged into counts) are then walked in order to pick the two ranks.

The result equals ``percentile`` (and SQL's ``quantile_cont``): for sorted
values v_1..v_k and h = q (k - 1) it is v_(i) + (h - floor h)(v_(i+1) - v_(i))
with i = floor(h) + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwater.functions.spread import join_groups, part_of

ACCURACY = 100_000
MARGIN = 4.0


def _rank_value(candidates: Column, below: Column, rank: Column) -> Column:
    """Value of 1-based ``rank`` given sorted (v, c) candidates and the count below them."""
    walk = F.aggregate(
        candidates,
        F.struct(below.cast("long").alias("seen"), F.lit(None).cast("double").alias("found")),
        lambda acc, e: F.struct(
            (acc["seen"] + e["c"]).alias("seen"),
            F.when(acc["found"].isNull() & (acc["seen"] + e["c"] >= rank), e["v"])
            .otherwise(acc["found"]).alias("found")))
    return walk["found"]


def bound_aggregates(measures: Sequence[str], q: float, accuracy: int = ACCURACY,
                     tag: str = "") -> list[Column]:
    """First pass, as aggregate columns to add to any ``groupBy(keys).agg``.

    Per measure ``m`` they give ``_k{tag}_m`` (non-NULL count) and
    ``_lo{tag}_m``, ``_hi{tag}_m``, an interval holding the order statistics
    the quantile needs (``tag`` keeps several quantiles apart).
    """
    eps = MARGIN / accuracy
    out = []
    for m in measures:
        v = F.col(m).cast("double")
        k = F.count(v)
        ab = F.percentile_approx(v, [max(q - eps, 0.0), min(q + eps, 1.0)], accuracy)
        out += [k.alias(f"_k{tag}_{m}"),
                F.when(k <= accuracy, F.min(v)).otherwise(ab[0]).alias(f"_lo{tag}_{m}"),
                F.when(k <= accuracy, F.max(v)).otherwise(ab[1]).alias(f"_hi{tag}_{m}")]
    return out


def exact_quantiles(df: DataFrame, keys: Sequence[str], measures: Sequence[str], q: float,
                    accuracy: int = ACCURACY, suffix: str = "_p95",
                    bounds: DataFrame | None = None, tag: str = "") -> DataFrame:
    """One row per group of ``keys`` with the exact ``q`` quantile of each measure (NULL if none).

    ``bounds`` may carry the :func:`bound_aggregates` columns per group when
    the caller already aggregates ``df`` by ``keys``; otherwise they are
    computed here.
    """
    keys = list(keys)
    if bounds is None:
        bounds = df.groupBy(*keys).agg(*bound_aggregates(measures, q, accuracy, tag))
    long = df.select(*keys, part_of(df).alias("_part"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures]))
        .alias("_m")).select(*keys, "_part", "_m.measure", "_m.v").where(F.col("v").isNotNull())
    gk = keys + ["measure"]
    bounds = bounds.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_k{tag}_{m}").alias("k"), F.col(f"_lo{tag}_{m}").alias("lo"),
                 F.col(f"_hi{tag}_{m}").alias("hi")) for m in measures])).alias("_b")) \
        .select(*keys, "_b.*").where(F.col("k") > 0)
    inside = (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi"))
    tallied = (join_groups(long, bounds, gk)
               .groupBy(*gk, F.when(inside, F.col("v")).alias("cv"))
               .agg(F.count(F.when(F.col("v") < F.col("lo"), 1)).alias("below"),
                    F.count(F.when(inside, 1)).alias("c")))
    picked = (tallied.groupBy(*gk)
              .agg(F.sum("below").alias("below"),
                   F.sort_array(F.collect_list(F.when(F.col("cv").isNotNull(),
                                                      F.struct(F.col("cv").alias("v"), F.col("c").alias("c")))))
                   .alias("cand"))
              .join(bounds.select(*gk, "k"), gk))
    h = F.lit(q) * (F.col("k") - 1)
    r1 = F.floor(h) + 1
    r2 = F.least(r1 + 1, F.col("k"))
    v1 = _rank_value(F.col("cand"), F.col("below"), r1)
    v2 = _rank_value(F.col("cand"), F.col("below"), r2)
    value = v1 + (h - F.floor(h)) * (v2 - v1)
    per_measure = picked.select(*gk, value.alias("qv"))
    return per_measure.groupBy(*keys).agg(*[
        F.max(F.when(F.col("measure") == m, F.col("qv"))).alias(f"{m}{suffix}") for m in measures])
