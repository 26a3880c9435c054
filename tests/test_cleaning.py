"""The cleaning expressions give the same answers as SQL text and as Columns."""

from pyspark.sql import functions as F

from reelgraph.functions.cleaning import (
    is_int_text,
    null_marker_to_null,
    parse_int_text,
    split_list,
    sql_string,
    strip_double_quotes,
)

# Odd cells as they appear in raw dumps: the null marker, padding, signs,
# units, out-of-range numbers, quotes and backslashes.
CELLS = ["12", " 7 ", "+3", "-4", "\\N", "", "abc", "90min", "1h30", "99999999999", '["Self"]', "O'Neil", "a\\b", None]


def _frame(spark):
    return spark.createDataFrame([(c,) for c in CELLS], "cell STRING")


def test_sql_text_and_column_forms_agree(spark):
    df = _frame(spark)
    for fn in (null_marker_to_null, parse_int_text, is_int_text, split_list, strip_double_quotes):
        rows = df.select(fn("cell").alias("by_name"), fn(F.col("cell")).alias("by_column")).collect()
        for r in rows:
            assert r.by_name == r.by_column, fn.__name__


def test_cleaning_values(spark):
    df = _frame(spark).select(
        "cell",
        parse_int_text("cell").alias("n"),
        null_marker_to_null("cell").alias("v"),
        split_list("cell").alias("parts"),
        strip_double_quotes("cell").alias("unquoted"),
    )
    got = {r.cell: r for r in df.collect() if r.cell is not None}
    assert [got[c].n for c in ["12", " 7 ", "+3", "-4"]] == [12, 7, 3, -4]
    assert all(got[c].n is None for c in ["\\N", "", "abc", "90min", "1h30", "99999999999"])
    assert got["\\N"].v is None and got["a\\b"].v == "a\\b"
    assert got[""].parts is None and got["O'Neil"].parts == ["O'Neil"]
    assert got['["Self"]'].unquoted == "[Self]"


def test_sql_string_round_trips(spark):
    values = ["\\N", "O'Neil", "a\\b", "tab\there", '"q"']
    row = spark.range(1).selectExpr(*[f"{sql_string(v)} AS c{i}" for i, v in enumerate(values)]).first()
    assert list(row) == values
