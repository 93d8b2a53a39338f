"""Statistical expressions built from Spark's native aggregates.

Spark has no Student-t distribution, so the two-sided p-value of a Pearson
correlation is computed from the exact finite series for integer degrees of
freedom (Abramowitz and Stegun, Handbook of Mathematical Functions, 26.7.3
and 26.7.4).  Everything stays JVM-side inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson_r(sxy: Column, sxx: Column, syy: Column, n: Column, min_n: int = 3) -> Column:
    """Pearson correlation from centred sums; NULL for n < min_n or a constant series.

    ``corr`` raises on constant input under ANSI mode, so r is built from
    ``regr_sxy``/``regr_sxx``/``regr_syy`` instead.
    """
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    clamped = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    return F.when((n >= min_n) & r.isNotNull() & ~F.isnan(r), clamped)


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of Student's t with ``n - 2`` degrees of freedom for ``r``.

    With a = |r|, c = 1 - r^2, df = n - 2, o = df mod 2, m = floor(df / 2):
    t_0 = 1, t_j = t_{j-1} c (2j - 1 + o) / (2j + o), S = t_0 + ... + t_{m-1};
    even df: p = 1 - a S; odd df: p = 1 - (2 / pi) (asin(a) + a sqrt(c) S).
    """
    a = F.least(F.abs(r), F.lit(1.0))
    c = F.lit(1.0) - a * a
    df = n - 2
    odd = df % 2
    m = F.floor(df / 2).cast("int")
    # S = t_0 + ... + t_{m-1}; the sequence is only built for m >= 2 because
    # sequence(1, 0) counts downwards instead of being empty.
    tail = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m - 1, F.lit(1))),
        F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s")),
        lambda acc, j: F.struct(
            (acc["t"] * c * (2 * j - 1 + odd) / (2 * j + odd)).alias("t"),
            (acc["s"] + acc["t"] * c * (2 * j - 1 + odd) / (2 * j + odd)).alias("s")),
        lambda acc: acc["s"])
    s = F.when(m <= 0, F.lit(0.0)).when(m == 1, F.lit(1.0)).otherwise(tail)
    even_p = F.lit(1.0) - a * s
    odd_p = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(a) + a * F.sqrt(c) * s)
    p = F.when(odd == 0, even_p).otherwise(odd_p)
    return F.when(r.isNull() | (n < 3), None).otherwise(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def regression_aggs(y: str, x: str, prefix: str = "") -> list[Column]:
    """Aggregates for a least-squares fit of ``y`` on ``x`` over non-NULL pairs."""
    yc, xc = F.col(y), F.col(x)
    return [
        F.count(F.when(yc.isNotNull() & xc.isNotNull(), 1)).alias(f"{prefix}n"),
        F.regr_slope(yc, xc).alias(f"{prefix}slope"),
        F.regr_intercept(yc, xc).alias(f"{prefix}intercept"),
        F.regr_sxx(yc, xc).alias(f"{prefix}sxx"),
        F.regr_syy(yc, xc).alias(f"{prefix}syy"),
        F.regr_sxy(yc, xc).alias(f"{prefix}sxy"),
    ]
