"""Approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 2 ** 14 registers: under 1 % standard error, and small counts are near exact


def approx_distinct(column: str) -> Column:
    """Estimated number of distinct values, from a sketch that starts as a short list."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS)))
