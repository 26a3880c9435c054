"""What revised ratings change in the graph."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.operators.catalog import Graph


def _listed(rows: DataFrame, table: str, key: str, change: str, ordering: str = "CAST(NULL AS INT)") -> DataFrame:
    return rows.selectExpr(f"'{table}' AS table_name", f"{key} AS id", f"{ordering} AS ordering", f"'{change}' AS change").distinct()


def graph_changes(before: DataFrame, revised: DataFrame, after: Graph, credits_before: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Records that were added or removed, and movies whose rating or votes changed.

    ``before`` holds the earlier movies among the ``revised`` titles; all others are as they were.
    ``credits_before`` returns the earlier credits of given movies, and is asked only for
    movies that left.  Copies of a credit row count as one record.
    """
    now = after.movies.join(revised, "tconst", "left_semi")
    came, left = now.join(before, "tconst", "left_anti"), before.join(now, "tconst", "left_anti")
    rating = F.struct("averageRating", "numVotes")
    both = now.select("tconst", rating.alias("new")).join(before.select("tconst", rating.alias("old")), "tconst")
    changed = both.where(~F.col("new").eqNullSafe(F.col("old")))

    new_credits, old_credits = after.credits.join(came, "tconst", "left_semi"), credits_before(left)
    new_people, old_people = new_credits.select("nconst").distinct(), old_credits.select("nconst").distinct()
    # Someone also credited on a movie that is there before and after is neither added nor removed.
    touched = new_people.union(old_people)
    stayed = after.credits.join(came, "tconst", "left_anti").join(touched, "nconst", "left_semi").select("nconst").distinct()
    changes = [
        _listed(came, "movies", "tconst", "added"),
        _listed(left, "movies", "tconst", "removed"),
        _listed(changed, "movies", "tconst", "changed"),
        _listed(new_credits, "credits", "tconst", "added", "ordering"),
        _listed(old_credits, "credits", "tconst", "removed", "ordering"),
        _listed(new_people.join(stayed.union(old_people), "nconst", "left_anti"), "people", "nconst", "added"),
        _listed(old_people.join(stayed.union(new_people), "nconst", "left_anti"), "people", "nconst", "removed"),
    ]
    found = changes[0]
    for more in changes[1:]:
        found = found.unionByName(more)
    return found
