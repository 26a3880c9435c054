"""Reachability over the collaboration network: degrees of separation and
connected components.

Two people are linked when they have credits on the same movie, so the
network is the bipartite person-movie graph seen through movies.  Both
algorithms iterate over that bipartite graph instead of materializing the
person-to-person links, whose number grows with the square of a movie's cast.

Each round is a handful of joins and aggregations.  Its result is saved in the shared
checkpoint folder, which cuts the lineage (round k does not replay rounds 1..k-1 after a lost
executor) and keeps every plan small.  The driver only reads whether a round found anyone,
or one count; no table of vertices or edges passes through it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.operators.catalog import Graph
from reelgraph.operators.collaborations import person_movie_edges
from reelgraph.operators.components import connected_components
from reelgraph.session import shared_dir


def shared_movies_edges(graph: Graph) -> DataFrame:
    """Distinct (tconst, nconst) edges of movies credited to two or more people.

    A movie with one person links nobody, so it is dropped before iterating.
    """
    edges = person_movie_edges(graph.credits)
    linking = edges.groupBy("tconst").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") > 1)
    return edges.join(linking.select("tconst"), "tconst", "left_semi")


class LinkSearch:
    """A breadth-first search for everyone whom links reach from one person.

    Round k finds the movies of the people at distance k that no round found before, and on
    them the people at distance k + 1.  ``people[k]`` holds the people at distance k and
    ``links[k]`` the edges of the movies found in round k.  A movie is found only once, so all
    rounds together save no edge twice.

    Tables are saved as Parquet files in the shared folder.  Spark takes their size from the
    files, so a small one is broadcast and the edges need no shuffle to meet it.
    """

    def __init__(self, graph: Graph, person: str):
        self.spark = graph.credits.sparkSession
        self.folder = f"{shared_dir(self.spark)}/links-{uuid.uuid4().hex}"
        edges = self.save(person_movie_edges(graph.credits), "edges")
        # Everyone with a credit is a person vertex; this spares a second pass over the credits.
        seed = graph.names.where(F.col("nconst") == F.lit(person)).join(edges, "nconst", "left_semi")
        self.people = [self.save(seed.select("nconst"), "people/distance=0")]
        self.links: list[DataFrame] = []
        found = None
        while not self.people[-1].isEmpty():
            k, newest = len(self.links), self.people[-1]
            movies = edges.join(newest, "nconst", "left_semi").select("tconst").distinct()
            # Of the movies found before, only those of the last round have people at distance k.
            found = self.save(movies if found is None else movies.join(found, "tconst", "left_anti"), f"movies/{k}")
            self.links.append(self.save(edges.join(found, "tconst", "left_semi"), f"links/{k}"))
            # They have people at distance k and k + 1 only.
            farther = self.links[k].select("nconst").distinct().join(newest, "nconst", "left_anti")
            self.people.append(self.save(farther, f"people/distance={k + 1}"))

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def distances(self) -> DataFrame:
        """``nconst`` and ``distance`` of everyone reached."""
        return self.spark.read.schema("nconst STRING, distance INT").parquet(f"{self.folder}/people")


def separation_degrees(graph: Graph, seed: str) -> DataFrame:
    """Fewest shared-movie links from ``seed`` to every reachable person.

    The seed itself has distance 0; a seed that is not a person gives no rows.
    """
    return LinkSearch(graph, seed).distances()


CHAIN_DDL = "step INT, nconst STRING, tconst STRING"


def connection_chain(graph: Graph, from_person: str, to_person: str | None = None) -> DataFrame:
    """The shortest chain of shared movies between two people, one row per person on it.

    Of several shortest chains it is the one with the smallest id at the first step where they
    differ, and each step names the smallest movie shared with the person before.  Without
    ``to_person`` the chain leads to the farthest person reachable, ties to the smallest id.
    People who aren't connected, or not in the graph, give no rows.

    One search from the chain's start gives all distances.  Going back from the end, each
    round's links are cut down to those that lead there; the chain then follows the smallest ids.
    """
    search = LinkSearch(graph, from_person)
    reached = search.distances()
    ends = reached if to_person is None else reached.where(F.col("nconst") == F.lit(to_person))
    end = ends.orderBy(F.desc("distance"), "nconst").first()
    chain = [(0, from_person, None)] if end else []
    if end and end["distance"]:
        last = end["distance"]
        leading = {last: search.save(search.people[last].where(F.col("nconst") == F.lit(end["nconst"])), f"leading/{last}")}
        hops = {}
        for k in range(last - 1, -1, -1):
            movies = search.links[k].join(leading[k + 1], "nconst", "left_semi").select("tconst").distinct()
            hops[k] = search.save(search.links[k].join(search.save(movies, f"leading_movies/{k}"), "tconst", "left_semi"), f"hops/{k}")
            leading[k] = search.save(hops[k].select("nconst").distinct().join(search.people[k], "nconst", "left_semi"), f"leading/{k}")
        for k in range(last):
            movies = hops[k].where(F.col("nconst") == F.lit(chain[-1][1])).select("tconst")
            nearer = hops[k].join(movies, "tconst", "left_semi").join(leading[k + 1], "nconst", "left_semi")
            best = nearer.orderBy("nconst", "tconst").first()
            chain.append((k + 1, best["nconst"], best["tconst"]))
    steps = search.spark.createDataFrame(chain, CHAIN_DDL)
    names = graph.names.where(F.col("nconst").isin([nconst for _, nconst, _ in chain]))
    movies = graph.movies.where(F.col("tconst").isin([tconst for _, _, tconst in chain if tconst]))
    titled = steps.join(names, "nconst").join(movies.select("tconst", "primaryTitle"), "tconst", "left")
    return titled.select("step", "nconst", "primaryName", "tconst", "primaryTitle").orderBy("step")


def collaboration_components(graph: Graph) -> DataFrame:
    """Connected groups of people, each named by its smallest nconst.

    Every person of a movie is linked to its smallest one, which connects the same people as
    all pairs would.  People without a link keep their own id.
    """
    edges = shared_movies_edges(graph)
    first = edges.groupBy("tconst").agg(F.min("nconst").alias("first"))
    links = edges.join(first, "tconst").select(F.col("nconst").alias("a"), F.col("first").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "nconst")
    labels = graph.people.select("nconst").join(found, "nconst", "left")
    labels = labels.select("nconst", F.coalesce("component", "nconst").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("nconst", "component", "component_size")
