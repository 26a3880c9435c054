"""Readers for the raw dumps.

Dumps are selected and cast by column name, never by position, so dumps with
more columns or another column order read the same.  Parquet dumps are read with
their own schema and projected; text dumps are read as headered, tab-separated
files with quoting switched off, because a title may start with a double quote
that must not open a quoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelgraph.schemas import DUMP_COLUMNS


def select_declared(df: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """Projects the declared columns by name and casts them to their types.

    The casts are one SQL projection, planned in a single call to Spark.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype.simpleString()}) AS `{name}`" for name, dtype in columns.items()]
    )


def read_dump(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw dump (``title_basics``, ``title_ratings``, ``title_principals`` or
    ``name_basics``) with its declared columns, ``\\N`` still as text."""
    columns, path = DUMP_COLUMNS[name], dump_path(data_dir, name, fmt)
    return select_declared(spark.read.parquet(path), columns) if fmt == "parquet" else scan_tsv(spark, path, columns)


def dump_path(data_dir: str, name: str, fmt: str) -> str:
    if fmt not in ("parquet", "tsv"):
        raise ValueError(f"unknown dump format {fmt!r}")
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def input_signature(spark: SparkSession, data_dir: str, names: tuple[str, ...], fmt: str = "parquet") -> str:
    """Changes whenever a file of the named dumps does: by name, size or date.

    Files are only listed; their content isn't read.
    """
    files = spark.read.format("binaryFile").load([dump_path(data_dir, name, fmt) for name in names])
    marks = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return str(files.agg(marks).first()[0])


def scan_tsv(spark: SparkSession, path: str | list[str], columns: dict[str, T.DataType] | None = None) -> DataFrame:
    """Reads headered UTF-8 tab-separated text with quoting and escaping off.

    Every cell is read as text; with ``columns`` the named columns are selected by
    header and cast.  A leading double quote stays part of the value, outer
    spaces and the text ``NA`` are kept, ``\\N`` stays text and an empty field is
    empty text, not null.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return (select_declared(df, columns) if columns else df).na.fill("")


def dump_lines(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Column names of a tab-separated dump, and its lines as ``line`` and ``fields``.

    Every line counts, blank ones and those with too few or too many fields included.  Each
    file of the dump begins with the header, so a line equal to it is taken for one.
    """
    lines = spark.read.text(path)
    first = lines.first()
    if first is None:
        raise ValueError(f"the dump {path} has no header")
    rows = lines.where(F.col("value") != F.lit(first["value"]))
    return first["value"].split("\t"), rows.select(F.col("value").alias("line"), F.split("value", "\t", -1).alias("fields"))
