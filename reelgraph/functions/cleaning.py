"""Cleaning expressions for raw dump cells.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation and push through projections.  Each comes as SQL text (the
``*_sql`` form, taking SQL text for its input) and as a Column function.  A
cleaning projection written as one ``selectExpr`` is planned by Spark in a
single call, where a tree of Column calls costs a round trip per node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelgraph.schemas import NULL_MARKER

# An integer cell: optional sign and digits, with outer white space allowed.
INT_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def sql_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal holding exactly ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_of(c: str | Column) -> str | None:
    return sql_name(c) if isinstance(c, str) else None


def null_marker_to_null_sql(expr: str) -> str:
    return f"nullif({expr}, {sql_string(NULL_MARKER)})"


def strip_double_quotes_sql(expr: str) -> str:
    # replace() works on the UTF-8 bytes; translate() would decode every value.
    return f"replace({expr}, '\"', '')"


def parse_int_text_sql(expr: str) -> str:
    pattern = sql_string(INT_TEXT_PATTERN)
    return f"CASE WHEN {expr} RLIKE {pattern} THEN try_cast(regexp_extract({expr}, {pattern}, 1) AS INT) END"


def is_int_text_sql(expr: str) -> str:
    return f"coalesce({expr} RLIKE {sql_string(INT_TEXT_PATTERN)}, false)"


def split_list_sql(expr: str, sep: str = ",") -> str:
    return f"split(nullif({expr}, ''), {sql_string(sep)})"


def null_marker_to_null(c: str | Column) -> Column:
    """The cell, or null where it is exactly the two characters ``\\N``."""
    if isinstance(c, str):
        return F.expr(null_marker_to_null_sql(sql_name(c)))
    return F.when(c == F.lit(NULL_MARKER), F.lit(None)).otherwise(c)


def strip_double_quotes(c: str | Column) -> Column:
    """Deletes every double-quote character: ``["Self"]`` becomes ``[Self]``."""
    if isinstance(c, str):
        return F.expr(strip_double_quotes_sql(sql_name(c)))
    return F.replace(c, F.lit('"'), F.lit(""))


def parse_int_text(c: str | Column) -> Column:
    """Integer value of text that is an optional sign and digits after trimming.

    Anything else (the null marker, empty text, ``abc``, ``90min``, ``1h30``,
    values out of the INT range) gives null instead of an error.
    """
    if isinstance(c, str):
        return F.expr(parse_int_text_sql(sql_name(c)))
    digits = F.regexp_extract(c, INT_TEXT_PATTERN, 1)
    return F.when(c.rlike(INT_TEXT_PATTERN), digits.try_cast("int"))


def is_int_text(c: str | Column) -> Column:
    """True where the text is an optional sign and digits after trimming."""
    if isinstance(c, str):
        return F.expr(is_int_text_sql(sql_name(c)))
    return F.coalesce(c.rlike(INT_TEXT_PATTERN), F.lit(False))


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Splits comma-joined text into a list; null or empty text gives null."""
    if isinstance(c, str):
        return F.expr(split_list_sql(sql_name(c), sep))
    return F.split(F.nullif(c, F.lit("")), sep)
