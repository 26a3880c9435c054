"""Quality rules: text statistics, fixed limits, and robust multivariate outliers.

Each language and source gets its own picture of an ordinary document: the mean and
covariance of transformed text statistics over the half of its documents that lie closest
together (minimum covariance determinant).  Documents far from it by Mahalanobis distance
are rejected.  Everything is DataFrame functions; groups are only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.documents import WORD, saved, saved_table

WINDOW_WORDS = 5
SYMBOLS = r"[#*$%&|<>]"
SHARE = 0.75  # of a group's documents that its estimate rests on
STEPS = 6
LEAST_ROWS = 50
CUTOFF = 150.0
FEATURES = ("size", "word_length", "symbols", "lines")
# Smallest standard deviation of each feature: many documents share one exact value,
# such as no symbols at all, and a spread of zero would reject all others.
LEAST_SPREAD = (0.5, 0.1, 0.1, 0.1)
CHI_SQUARE_MEDIAN = 3.357  # of four degrees of freedom


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts of each whole text: words, their characters, symbols, repeated lines and words.

    A repeated word lies in a window of five words that occurs twice or more in the text.
    A null text has no words.  Columns other than id, text and ``keep`` are ignored.
    """
    rows = docs.select(id_col, *keep, F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.select(
        id_col,
        *keep,
        F.regexp_extract_all("body", F.lit(WORD), F.lit(0)).alias("words"),
        (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS + "+", ""))).alias("n_symbols"),
        F.expr(f"filter(split(body, '\\n'), line -> line rlike r'{WORD}')").alias("lines"),
    )
    counts = [
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    ]
    rows = rows.select(id_col, *keep, *counts, F.expr("transform(words, word -> xxhash64(word))").alias("hashes"))
    names = [id_col, *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    later = ", ".join(f"get(hashes, i + {k})" for k in range(1, WINDOW_WORDS))
    rows = rows.select(
        *names,
        F.expr(
            f"slice(transform(hashes, (h, i) -> xxhash64(h, {later})), 1, greatest(size(hashes) - {WINDOW_WORDS - 1}, 0))"
        ).alias("windows"),
    )
    # Only texts with a repeated window are sorted; equal windows then lie side by side.
    rows = rows.select(
        *names,
        F.expr(
            "if(size(array_distinct(windows)) = size(windows), null,"
            " array_sort(transform(windows, (w, i) -> struct(w AS w, i AS i))))"
        ).alias("sorted"),
    )
    rows = rows.select(
        *names,
        F.expr(
            "array_sort(transform(filter(sorted, (x, k) ->"
            " coalesce(get(sorted, k - 1).w = x.w, false) OR coalesce(get(sorted, k + 1).w = x.w, false)), x -> x.i))"
        ).alias("found"),
    )
    covered = f"transform(found, (i, k) -> least({WINDOW_WORDS}, coalesce(get(found, k + 1) - i, {WINDOW_WORDS})))"
    return rows.select(
        *names, F.expr(f"coalesce(aggregate({covered}, 0L, (sum, n) -> sum + n), 0L)").alias("n_repeat_words")
    )


def breaks_limits() -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def transformed() -> list[Column]:
    """The statistics on scales where ordinary documents spread about evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / words),
        F.log1p(10 * F.col("n_symbols") / words),
        F.log1p(100 * F.col("n_dup_lines") / words),
    ]


def _distance(centre: str, factor: str) -> str:
    """Squared Mahalanobis distance of ``x``: forward substitution with the Cholesky factor."""
    solved: list[str] = []
    for i in range(len(FEATURES)):
        inner = "".join(f" - {factor}[{i * (i + 1) // 2 + j}] * {s}" for j, s in enumerate(solved))
        solved.append(f"((x[{i}] - {centre}[{i}]{inner}) / {factor}[{i * (i + 1) // 2 + i}])")
    return " + ".join(f"{s} * {s}" for s in solved)


def _fitted(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of ``x`` in each group."""
    d = len(FEATURES)
    moments = [F.avg(F.expr(f"x[{i}]")).alias(f"m{i}") for i in range(d)]
    moments += [F.covar_pop(F.expr(f"x[{i}]"), F.expr(f"x[{j}]")).alias(f"c{i}_{j}") for i in range(d) for j in range(i + 1)]
    fit = rows.groupBy(*groups).agg(*moments)
    for i in range(d):  # one column of the factor after the other, row by row
        for j in range(i + 1):
            rest = " - ".join([f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))])
            least = LEAST_SPREAD[i] ** 2
            cell = f"sqrt(greatest({rest} + {least}, {least}))" if i == j else f"({rest}) / l{j}_{j}"
            fit = fit.withColumn(f"l{i}_{j}", F.expr(cell))
    return fit.select(
        *groups,
        F.array(*[F.col(f"m{i}") for i in range(d)]).alias("centre"),
        F.array(*[F.col(f"l{i}_{j}") for i in range(d) for j in range(i + 1)]).alias("factor"),
    )


def _estimate_plan(rows: DataFrame, groups: list[str]) -> DataFrame:
    """For each group, the ``cell`` that its rows are measured by and all ``cells`` they enter.

    A cell is a set of rows with one estimate, and named by an array: a group by its values,
    the small groups of a language by its value and ``pooled``, a whole language by its value
    alone, and the whole table by nothing.
    """
    sizes = saved_table(rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("n")))
    small = F.col("n") < LEAST_ROWS
    wholes = saved_table(sizes.groupBy(groups[0]).agg(F.sum(F.when(small, F.col("n")).otherwise(0)).alias("pool"), F.sum("n").alias("whole")))
    table = F.array().cast("array<string>")
    language = F.array(groups[0])
    pool_fits, language_fits = F.col("pool") >= LEAST_ROWS, F.col("whole") >= LEAST_ROWS
    own = F.when(~small, F.array(*groups)).when(pool_fits, F.array(F.col(groups[0]), F.lit("pooled"))).when(language_fits, language).otherwise(table)
    cells = [own, F.when((F.col("pool") > 0) & ~pool_fits & language_fits, language)]
    if not wholes.where(~language_fits).isEmpty():
        cells.append(table)
    return saved_table(sizes.join(wholes, groups[0]).select(*groups, own.alias("cell"), F.array_distinct(F.array_compact(F.array(*cells))).alias("cells")))


def outlier_distances(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Add ``distance``: how far ``x`` lies from the ordinary documents of its group.

    The estimate starts at the medians with the features taken as independent.  Each step
    keeps the closest share of every group and fits them anew, which never raises the
    determinant of the covariance.  Distances are scaled so that their median is that of
    a normal sample.  Null group values form groups of their own.  Groups of fewer than
    ``LEAST_ROWS`` rows are pooled under their first group column.  Where even the pool is
    smaller, its rows are measured by all rows with the same first group column, and where
    those are too few, by the whole table, however small it is.
    """
    groups = [f"g{i}" for i in range(len(group_cols))]
    rows = rows.select("*", *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(g) for g, c in zip(groups, group_cols)])
    # What is known of each group is saved before it is joined, so no step computes it again.
    points = saved(rows.join(_estimate_plan(rows, groups), groups).drop(*groups))
    samples = points.select("x", F.explode("cells").alias("cell"))
    d = len(FEATURES)
    middle = samples.groupBy("cell").agg(
        *[F.percentile_approx(F.expr(f"x[{i}]"), F.expr("array(0.25, 0.5, 0.75)"), 1000).alias(f"q{i}") for i in range(d)]
    )
    spread = [f"greatest((q{i}[2] - q{i}[0]) / 1.349, {LEAST_SPREAD[i]}D)" for i in range(d)]
    start = middle.select(
        "cell",
        F.array(*[F.expr(f"q{i}[1]") for i in range(d)]).alias("centre"),
        F.expr("array(" + ", ".join(spread[i] if i == j else "0D" for i in range(d) for j in range(i + 1)) + ")").alias("factor"),
    )
    estimate = saved_table(start)
    distance = F.expr(_distance("centre", "factor"))
    near = F.percentile_approx("distance", F.lit(SHARE), F.lit(1000))
    for _ in range(STEPS):
        measured = samples.join(estimate, "cell").select("x", "cell", distance.alias("distance"))
        limits = saved_table(measured.groupBy("cell").agg(near.alias("limit")))
        estimate = saved_table(_fitted(measured.join(limits, "cell").where("distance <= limit"), ["cell"]))
    measured = samples.join(estimate, "cell").select("cell", distance.alias("distance"))
    scale = saved_table(measured.groupBy("cell").agg(F.percentile_approx("distance", F.lit(0.5), F.lit(1000)).alias("half")))
    estimate = saved_table(estimate.join(scale, "cell"))
    scaled = distance * CHI_SQUARE_MEDIAN / F.greatest(F.col("half"), F.lit(CHI_SQUARE_MEDIAN))
    return points.join(estimate, "cell").select(*[c for c in points.columns if c not in ("cell", "cells")], scaled.alias("distance"))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source"), cutoff: float = CUTOFF) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    A document is kept when it breaks no fixed limit and its distance is at most ``cutoff``.
    Texts that break a limit don't enter the estimates, and have a null distance.  An empty
    table gives an empty result.
    """
    rows = text_statistics(docs, id_col, text_col, keep=group_cols)
    rows = saved(rows.select("*", breaks_limits().alias("base_failed"), F.array(*transformed()).alias("x")))
    sound = outlier_distances(rows.where(~F.col("base_failed")), list(group_cols))
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    kept = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= cutoff)
    return sound.unionByName(failed).drop("x").withColumn("kept", kept)
