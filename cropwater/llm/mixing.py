"""Mix sources to target weights by temperature, and deal the result out in blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwater.llm.tables import stored

MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
# Exponents tried in each pass over the sources: as much as four bisections.
TRIALS = 15
PASSES = 12


def word_count(text: Column) -> Column:
    """The number of words of a text, the default measure of its tokens."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), ""))


def mixing_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None) -> float:
    """The temperature exponent for token counts ``tokens`` by source.

    Weights are the sources' token shares to the power of the exponent, made to
    sum to one: 1 keeps the shares, 0 gives all sources equal weight.  Without
    ``entropy``, the exponent is the smallest at which no source is repeated
    more than ``max_repeats`` times while the largest is used once.  With it,
    the exponent is the one whose weights have that entropy (in nats), but
    never below the repetition limit.  Both fall steadily with the exponent, so
    the bracket narrows by trying several exponents in one aggregation.
    """
    largest = sources.agg(F.max("tokens")).first()[0]
    if not largest:
        return 1.0

    def crossing(measure, limit: float) -> float:
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            trials = [low + (high - low) * (i + 1) / (TRIALS + 1) for i in range(TRIALS)]
            values = sources.agg(*(measure(a).alias(f"v{i}") for i, a in enumerate(trials))).first()
            above = sum(v > limit for v in values)
            low, high = ([low, *trials])[above], ([*trials, high])[above]
        return high

    share = F.col("tokens") / largest

    def entropy_at(a: float) -> Column:
        weight = F.pow(share, F.lit(a))
        return F.log(F.sum(weight)) - F.sum(weight * F.log(share)) * a / F.sum(weight)

    exponent = crossing(lambda a: F.max(F.pow(share, F.lit(a - 1))), max_repeats)
    return exponent if entropy is None else max(exponent, crossing(entropy_at, entropy))


def mix(docs: DataFrame, budget: int | None = None, max_repeats: float = MAX_REPEATS, entropy: float | None = None,
        tokens: Column | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 1) -> DataFrame:
    """Repeat and order documents so that every stretch of the output has the target mixture.

    Each source gets its weight's share of ``budget`` tokens, taken from one
    random permutation of its documents that is run through again and again.
    The default budget is the smallest that uses every document at least once;
    a smaller one leaves the end of a permutation out.  The output is cut into
    blocks of about ``block_tokens`` tokens, each with every source's share.

    Returns ``doc`` (the row as given), ``tokens``, ``weight`` of the source,
    ``epoch`` (0 for the first use), ``block`` and ``place``, by which a block
    is ordered.  ``tokens`` defaults to the words of ``text``.  Documents
    without a source form a source of their own.  Documents without tokens cost
    nothing: they count as one token.  Repeated rows are separate documents.
    An empty table gives an empty result.

    A permutation is made of parts: documents are dealt at random into about
    as many parts as a part has documents, so that neither the running sum over
    a source's parts nor the one inside a part gathers a large source.
    """
    size = F.greatest((word_count(F.col("doc.text")) if tokens is None else tokens).cast("long"), F.lit(1).cast("long"))
    counted = (docs.select(F.struct("*").alias("doc")).withColumn("source", F.col("doc.source"))
               .withColumn("tokens", size).withColumn("draw", F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text")))
    sources = stored(counted.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")), "sources")
    exponent = mixing_exponent(sources, max_repeats, entropy)
    totals = sources.agg(F.max("tokens").alias("largest"),
                         F.sum(F.pow("tokens", F.lit(exponent))).alias("scale")).first()
    largest, scale = totals.largest or 1, totals.scale or 1.0
    total = float(budget or scale * largest ** (1 - exponent))
    weights = sources.select(F.col("source").alias("of"), F.col("tokens").alias("source_tokens"),
                             F.ceil(F.sqrt("docs")).alias("parts"),
                             (F.pow("tokens", F.lit(exponent)) / scale).alias("weight"))
    dealt = (counted.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("part", F.pmod("draw", "parts")))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(dealt.groupBy("source", "part").agg(F.sum("tokens").alias("part_tokens"))
                   .select(F.col("source").alias("of"), F.col("part").alias("of_part"),
                           F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start")), "parts")
    inside = (Window.partitionBy("source", "part").orderBy(F.xxhash64("draw"), "draw")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
              .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
              .withColumn("start", F.col("part_start") + F.col("inside")))
    # A use begins at start + epoch x source tokens and counts while that lies inside the source's quota.
    quota = F.greatest(F.lit(total) * F.col("weight") * (1 - 1e-14), F.lit(0.5))
    uses = F.ceil((quota - F.col("start")) / F.col("source_tokens"))
    place = (F.col("start") + F.col("epoch") * F.col("source_tokens")) / quota
    blocks = max(1, round(total / block_tokens))
    return (placed.where(uses > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), uses - 1)))
            .select("doc", "tokens", "weight", "epoch", F.floor(place * blocks).alias("block"), place.alias("place")))
