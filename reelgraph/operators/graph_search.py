"""Vertex lookups, text search and path patterns over the graph.

Credits form a multiset.  Two copies of one credit row are different edges, so
in every pattern a row pairs with its copy.  Rather than numbering copies
before a join, rows are collapsed to their multiplicity ``m`` first; the pair of
two distinct rows then stands for ``m_a * m_b`` paths and a row with itself for
``m * (m - 1)``.  Joins carry one row per distinct credit and the weights are
expanded only where individual paths are the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.catalog import Graph
from reelgraph.session import shared_dir

EDGE_TYPE = "WORKED_ON"
DEFAULT_PATH_LIMIT = 50


def name_of(graph: Graph, nconst: str) -> Column:
    """Scalar subquery: the primaryName of one person id, null if the person has no credit."""
    credited = graph.credits.where(F.col("nconst") == F.lit(nconst)).select("nconst")
    named = graph.names.where(F.col("nconst") == F.lit(nconst))
    return named.join(credited, "nconst", "left_semi").select("primaryName").scalar()


def most_common_title(movies: DataFrame) -> Column:
    """Scalar subquery: the title held by the most movies, ties to the smallest."""
    return (
        movies.where(F.col("primaryTitle").isNotNull())
        .groupBy("primaryTitle")
        .count()
        .orderBy(F.desc("count"), F.asc("primaryTitle"))
        .limit(1)
        .select("primaryTitle")
        .scalar()
    )


def _value(v: str | Column) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def lookup_vertices(df: DataFrame, by: str, value: str | Column) -> DataFrame:
    """Exact, case-sensitive match on ``primaryName`` or ``primaryTitle``."""
    if by not in ("primaryName", "primaryTitle"):
        raise ValueError(f"lookup by {by!r} is not supported")
    return df.where(F.col(by) == _value(value))


def keyword_search(df: DataFrame, column: str, keyword: str) -> DataFrame:
    """Rows whose ``column`` contains ``keyword``, ignoring case.

    Both sides are lower-cased with Unicode case mapping and no accent folding;
    white space counts.  An empty keyword matches every non-null value.
    """
    return df.where(F.lower(F.col(column)).contains(F.lower(F.lit(keyword))))


def filmography(graph: Graph) -> DataFrame:
    """One row per credit with its person's name and its movie's title, year and rating.

    The person join is keyed by a skewed id (one person can hold a large share
    of all credits); adaptive execution splits such a partition, or turns the
    join into a broadcast when the people table measures small at run time.
    """
    people = graph.names
    movies = graph.movies.select("tconst", "primaryTitle", "startYear", "averageRating")
    return (
        graph.credits.select("tconst", "ordering", "nconst", "category")
        .join(movies, "tconst")
        .join(people, "nconst")
        .select("nconst", "primaryName", "category", "ordering", "tconst", "primaryTitle", "startYear", "averageRating")
    )


def credit_rows(credits: DataFrame) -> DataFrame:
    """Distinct credit rows with their multiplicity ``m``.

    Rows equal in (tconst, ordering) are copies, so grouping by the row's
    columns loses nothing.  Credits arrive laid out by person; dealing them out by
    title first spreads a prolific person's rows over all tasks, and joins by title
    use the same layout.
    """
    return credits.repartition("tconst").groupBy("tconst", "ordering", "nconst", "category").agg(F.count(F.lit(1)).alias("m"))


def pair_weight(a: str = "a", b: str = "b") -> Column:
    """Number of ordered pairs of two different credit rows behind two distinct rows."""
    same = F.col(f"{a}.ordering") == F.col(f"{b}.ordering")
    ma, mb = F.col(f"{a}.m"), F.col(f"{b}.m")
    return F.when(same, ma * (ma - F.lit(1))).otherwise(ma * mb)


def weighted_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Ordered pairs of distinct credit rows on one movie with their path weight ``w``.

    ``left`` and ``right`` are ``credit_rows`` outputs (possibly filtered).
    Columns: tconst, nconst/ordering/category of each side, w > 0.
    """
    a = left.alias("a")
    b = right.alias("b")
    return (
        a.join(b, F.col("a.tconst") == F.col("b.tconst"))
        .select(
            F.col("a.tconst").alias("tconst"),
            F.col("a.nconst").alias("nconst_a"),
            F.col("a.ordering").alias("ordering_a"),
            F.col("a.category").alias("category_a"),
            F.col("b.nconst").alias("nconst_b"),
            F.col("b.ordering").alias("ordering_b"),
            F.col("b.category").alias("category_b"),
            pair_weight().alias("w"),
        )
        .where(F.col("w") > 0)
    )


def _roles(df: DataFrame, roles: list[str] | None) -> DataFrame:
    return df if roles is None else df.where(F.col("category").isin(list(roles)))


def co_credits(credits: DataFrame, left_roles: list[str] | None = None, right_roles: list[str] | None = None) -> DataFrame:
    """Every ordered pair of two different credit rows on the same movie.

    A movie with n credit rows gives n(n-1) rows.  Optional role lists restrict
    the category of either side.
    """
    rows = credit_rows(credits)
    pairs = weighted_pairs(_roles(rows, left_roles), _roles(rows, right_roles))
    return pairs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("w")))).select(
        "tconst", "nconst_a", "ordering_a", "category_a", "nconst_b", "ordering_b", "category_b"
    )


PATH_ORDER = ["tconst", "seed_ordering", "other_ordering"]


def neighborhood_paths(credits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Paths seed person -> movie <- co-worker for seed people.

    ``seeds`` has columns ``seed`` (the name searched for) and ``nconst``.  One
    output row per path (weights expanded): seed, seed_nconst, tconst,
    seed_ordering, other_nconst, other_ordering.  Only movies of seed people
    enter the pair join.
    """
    rows = credit_rows(credits)
    seed_rows = rows.join(seeds.select("nconst", "seed"), "nconst")
    seed_movies = seed_rows.select("tconst").distinct()
    others = rows.join(seed_movies, "tconst", "left_semi")
    a = seed_rows.alias("a")
    b = others.alias("b")
    return (
        a.join(b, F.col("a.tconst") == F.col("b.tconst"))
        .select(
            F.col("a.seed").alias("seed"),
            F.col("a.nconst").alias("seed_nconst"),
            F.col("a.tconst").alias("tconst"),
            F.col("a.ordering").alias("seed_ordering"),
            F.col("b.nconst").alias("other_nconst"),
            F.col("b.ordering").alias("other_ordering"),
            pair_weight().alias("w"),
        )
        .where(F.col("w") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("w"))))
        .drop("w", "copy")
    )


def person_neighborhood(graph: Graph, name: str | Column, limit: int = DEFAULT_PATH_LIMIT) -> DataFrame:
    """The first ``limit`` paths from everyone named ``name`` to co-workers.

    Paths are ordered by movie, then the two credit positions.  A movie with two credit rows or
    more gives at least one path, so the first ``limit`` such movies hold all that is asked
    for.  Only their credits are paired, however many movies the people have; these few
    rows are saved, so the dumps are read once to find the movies and once to get the rows.
    """
    if limit < 1:
        raise ValueError("limit must be a positive integer")
    shared_dir(graph.credits.sparkSession)
    seeds = graph.names.where(F.col("primaryName") == _value(name)).select("nconst", F.col("primaryName").alias("seed")).checkpoint()
    credits = graph.credits.select("tconst", "ordering", "nconst", "category")
    own = credits.join(seeds, "nconst", "left_semi").select("tconst").distinct()
    linking = credits.join(own, "tconst", "left_semi").groupBy("tconst").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    first = linking.select("tconst").orderBy("tconst").limit(limit)
    near = credits.join(first, "tconst", "left_semi").checkpoint()
    return neighborhood_paths(near, seeds).orderBy(*PATH_ORDER).limit(limit)


def person_neighborhood_all(graph: Graph, limit: int = DEFAULT_PATH_LIMIT) -> DataFrame:
    """Each person name's first ``limit`` paths, for all names at once.

    A per-name ``row_number`` window filtered to ``<= limit``; Spark inserts a
    partial group limit before the shuffle, so a name with very many paths sends
    at most ``limit`` rows per task.
    """
    if limit < 1:
        raise ValueError("limit must be a positive integer")
    seeds = graph.names.where(F.col("primaryName").isNotNull()).select("nconst", F.col("primaryName").alias("seed"))
    w = Window.partitionBy("seed").orderBy(*PATH_ORDER)
    return (
        neighborhood_paths(graph.credits, seeds)
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= limit)
        .drop("rn")
    )


def title_neighborhood(graph: Graph, title: str | Column, limit: int = DEFAULT_PATH_LIMIT) -> DataFrame:
    """The first ``limit`` paths from every movie titled ``title`` to its credits."""
    if limit < 1:
        raise ValueError("limit must be a positive integer")
    seeds = graph.movies.where(F.col("primaryTitle") == _value(title)).select(
        "tconst", F.col("primaryTitle").alias("seed")
    )
    return (
        graph.credits.join(seeds, "tconst")
        .select("seed", "tconst", "ordering", "nconst", "category")
        .orderBy("tconst", "ordering")
        .limit(limit)
    )


def subgraph_nodes(paths: DataFrame, graph: Graph) -> DataFrame:
    """Distinct vertices on person-search paths, captioned for drawing.

    The caption is the person's name or the movie's title, or the id when that
    is null.  ``paths`` is read once: each path gives its three vertices through
    one ``inline``.  Spark broadcasts the wanted ids where they measure small.
    """
    ids = paths.selectExpr(
        "seed",
        "inline(array("
        "named_struct('id', seed_nconst, 'label', 'Person'), "
        "named_struct('id', other_nconst, 'label', 'Person'), "
        "named_struct('id', tconst, 'label', 'Movie')))",
    ).distinct()
    vertices = graph.names.selectExpr("nconst AS id", "'Person' AS label", "primaryName AS name").unionByName(
        graph.movies.selectExpr("tconst AS id", "'Movie' AS label", "primaryTitle AS name")
    )
    captions = vertices.join(ids.select("id", "label").distinct(), ["id", "label"], "left_semi")
    return (
        ids.join(captions, ["id", "label"], "left")
        .selectExpr("seed", "id", "label", "coalesce(name, id) AS caption")
        .distinct()
    )


def subgraph_edges(paths: DataFrame) -> DataFrame:
    """Distinct credits used by person-search paths, each once; ``paths`` is read once."""
    return (
        paths.selectExpr(
            "seed",
            "inline(array("
            "named_struct('startNode', seed_nconst, 'endNode', tconst, 'ordering', seed_ordering), "
            "named_struct('startNode', other_nconst, 'endNode', tconst, 'ordering', other_ordering)))",
        )
        .distinct()
        .withColumn("type", F.lit(EDGE_TYPE))
    )


def title_subgraph(graph: Graph, title: str | Column | None = None, limit: int = DEFAULT_PATH_LIMIT) -> DataFrame:
    """Nodes and edges of the search for one title, or for every title at once.

    Each title has the first ``limit`` paths that ``title_neighborhood`` gives for it.  Spark
    cuts a title's paths to the limit before the shuffle too, so a title shared by very many
    movies is no hot key.
    """
    if limit < 1:
        raise ValueError("limit must be a positive integer")
    titled = graph.movies.where(F.col("primaryTitle").isNotNull() if title is None else F.col("primaryTitle") == _value(title))
    seeds = titled.select("tconst", F.col("primaryTitle").alias("seed"))
    first = Window.partitionBy("seed").orderBy("tconst", "ordering")
    paths = (
        graph.credits.select("tconst", "ordering", "nconst")
        .join(seeds, "tconst")
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= limit)
    )
    elements = paths.join(graph.names, "nconst", "left").selectExpr(
        "seed",
        "inline(array("
        "named_struct('element', 'node', 'id', tconst, 'end_node', CAST(NULL AS STRING), 'ordering', CAST(NULL AS INT), "
        "'label', 'Movie', 'caption', seed), "
        "named_struct('element', 'node', 'id', nconst, 'end_node', CAST(NULL AS STRING), 'ordering', CAST(NULL AS INT), "
        "'label', 'Person', 'caption', coalesce(primaryName, nconst)), "
        f"named_struct('element', 'edge', 'id', nconst, 'end_node', tconst, 'ordering', ordering, "
        f"'label', '{EDGE_TYPE}', 'caption', CAST(NULL AS STRING))))",
    )
    return elements.distinct().select("seed", "element", "id", "end_node", "ordering", "label", "caption")
