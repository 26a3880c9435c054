"""Exact means of one-decimal ratings.

Ratings carry one decimal, so they are summed as integer tenths.  An integer sum
does not depend on the order in which partitions are combined, which makes the
means reproducible bit for bit on any cluster layout, and lets the half-up
rounding to two decimals be done in integer arithmetic: a true mean of 6.445
rounds to 6.45, never 6.44.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings are stored with one decimal: one unit is a tenth of a point.
RATING_SCALE = 10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths(rating: str | Column, scale: int = RATING_SCALE) -> Column:
    """The rating as an exact integer count of 1/scale units (null stays null)."""
    return F.round(_col(rating) * F.lit(scale)).cast("bigint")


def exact_mean(total_units: str | Column, n: str | Column, scale: int = RATING_SCALE) -> Column:
    """Unrounded mean from an integer unit sum and a count; null when n is 0."""
    n = _col(n)
    return F.when(n > 0, _col(total_units) / (n * F.lit(float(scale))))


def rounded_mean(
    total_units: str | Column, n: str | Column, scale: int = RATING_SCALE, digits: int = 2
) -> Column:
    """Mean rounded half up to ``digits`` decimals, computed in integers.

    With s units of 1/scale and n values, the mean times 10**digits is
    s * 10**digits / (scale * n); adding one half and flooring is
    (2 * s * 10**digits + scale * n) div (2 * scale * n).
    """
    s = _col(total_units)
    n = _col(n)
    factor = 10**digits
    numerator = s * F.lit(2 * factor) + n * F.lit(scale)
    denominator = n * F.lit(2 * scale)
    quotient = F.call_function("div", numerator, denominator)
    return F.when(n > 0, quotient.cast("double") / F.lit(float(factor)))


def rating_sums(rating: str | Column, weight: str | Column | None = None) -> list[Column]:
    """Aggregates ``units`` (weighted tenths) and ``n`` (weighted count of non-null ratings)."""
    r = tenths(rating)
    if weight is None:
        return [F.sum(r).alias("units"), F.count(r).alias("n")]
    w = _col(weight)
    return [
        F.sum(r * w).alias("units"),
        F.sum(F.when(r.isNotNull(), w).otherwise(F.lit(0))).alias("n"),
    ]
