"""Column-level helpers built only from Spark's built-in expressions."""

from reelgraph.functions.cleaning import (
    null_marker_to_null,
    parse_int_text,
    split_list,
    strip_double_quotes,
)
from reelgraph.functions.ratings import exact_mean, rounded_mean, tenths

__all__ = [
    "null_marker_to_null",
    "parse_int_text",
    "split_list",
    "strip_double_quotes",
    "exact_mean",
    "rounded_mean",
    "tenths",
]
