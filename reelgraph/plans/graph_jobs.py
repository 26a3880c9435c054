"""Jobs for graph search, pair ratings, collaborations and per-person statistics.

Defaults mirror the browsing pages: the name searched for defaults to the name
of person ``nm0000002`` and the title to the most common movie title; both are
scalar subqueries, so the whole job stays one lazy plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgraph.operators import collaborations as collab
from reelgraph.operators import graph_search as gs
from reelgraph.operators import network
from reelgraph.operators import pairs
from reelgraph.operators import people as ppl
from reelgraph.operators.catalog import Graph
from reelgraph.plans.catalog_jobs import load_graph
from reelgraph.plans.report_jobs import store_best_genres
from reelgraph.session import shared_dir

DEFAULT_PERSON = "nm0000002"
DEFAULT_OTHER_PERSON = "nm0000001"
DEFAULT_NAME_KEYWORD = "vel"
DEFAULT_TITLE_KEYWORD = "of the"


def filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit with its person's name and its movie's title, year and rating."""
    return gs.filmography(load_graph(spark, data_dir))


def lookup_people_by_name(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Person vertices with an exact name (default: the name of nm0000002)."""
    g = load_graph(spark, data_dir)
    return gs.lookup_vertices(g.people, "primaryName", name if name is not None else gs.name_of(g, DEFAULT_PERSON))


def lookup_movies_by_title(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Movie vertices with an exact title (default: the most common title)."""
    g = load_graph(spark, data_dir)
    return gs.lookup_vertices(g.movies, "primaryTitle", title if title is not None else gs.most_common_title(g.movies))


def name_search(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_NAME_KEYWORD) -> DataFrame:
    """People whose name contains the keyword, ignoring case."""
    return gs.keyword_search(load_graph(spark, data_dir).people, "primaryName", keyword).select("nconst", "primaryName")


def title_search(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_TITLE_KEYWORD) -> DataFrame:
    """Movies whose title contains the keyword, ignoring case."""
    return gs.keyword_search(load_graph(spark, data_dir).movies, "primaryTitle", keyword).select(
        "tconst", "primaryTitle", "startYear"
    )


def person_neighborhood(spark: SparkSession, data_dir: str, name: str | None = None, limit: int = gs.DEFAULT_PATH_LIMIT) -> DataFrame:
    """First paths person -> movie -> co-worker for everyone with a name."""
    g = load_graph(spark, data_dir)
    return gs.person_neighborhood(g, name if name is not None else gs.name_of(g, DEFAULT_PERSON), limit)


def title_neighborhood(spark: SparkSession, data_dir: str, title: str | None = None, limit: int = gs.DEFAULT_PATH_LIMIT) -> DataFrame:
    """First paths from every movie with a title to its credited people."""
    g = load_graph(spark, data_dir)
    return gs.title_neighborhood(g, title if title is not None else gs.most_common_title(g.movies), limit)


def person_neighborhood_all(spark: SparkSession, data_dir: str, limit: int = gs.DEFAULT_PATH_LIMIT) -> DataFrame:
    """Every person name's first paths to co-workers."""
    return gs.person_neighborhood_all(load_graph(spark, data_dir), limit)


def search_paths(g: Graph, name: str | None = None, limit: int = gs.DEFAULT_PATH_LIMIT) -> DataFrame:
    """The person search's paths, at most ``limit`` rows, checkpointed to the
    shared folder once so both subgraph tables read them without searching again."""
    shared_dir(g.people.sparkSession)
    return gs.person_neighborhood(g, name if name is not None else gs.name_of(g, DEFAULT_PERSON), limit).checkpoint()


def subgraph_nodes(spark: SparkSession, data_dir: str, name: str | None = None, limit: int = gs.DEFAULT_PATH_LIMIT) -> DataFrame:
    """Vertices of the person-search subgraph, captioned for drawing."""
    g = load_graph(spark, data_dir)
    return gs.subgraph_nodes(search_paths(g, name, limit), g)


def subgraph_edges(spark: SparkSession, data_dir: str, name: str | None = None, limit: int = gs.DEFAULT_PATH_LIMIT) -> DataFrame:
    """Edges of the person-search subgraph, each credit once."""
    return gs.subgraph_edges(search_paths(load_graph(spark, data_dir), name, limit))


def title_subgraph(spark: SparkSession, data_dir: str, title: str | None = None, limit: int = gs.DEFAULT_PATH_LIMIT) -> DataFrame:
    """Nodes and edges of the search for each title, or for one."""
    return gs.title_subgraph(load_graph(spark, data_dir), title, limit)


def co_credits(spark: SparkSession, data_dir: str, left_roles=None, right_roles=None) -> DataFrame:
    """Every ordered pair of two different credits on the same movie."""
    return gs.co_credits(load_graph(spark, data_dir).credits, left_roles, right_roles)


def pair_average_rating(spark: SparkSession, data_dir: str, name_a: str | None = None, name_b: str | None = None) -> DataFrame:
    """Mean rating of the movies two names share, over credit pairs."""
    g = load_graph(spark, data_dir)
    a = name_a if name_a is not None else gs.name_of(g, DEFAULT_OTHER_PERSON)
    b = name_b if name_b is not None else gs.name_of(g, DEFAULT_PERSON)
    return pairs.pair_average_rating(g, a, b)


def pair_ratings_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean movie rating of every ordered pair of people, by id."""
    return pairs.pair_ratings_by_id(load_graph(spark, data_dir))


def pair_ratings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean movie rating of every ordered pair of names."""
    return pairs.pair_ratings_by_name(load_graph(spark, data_dir))


def actor_director_ratings(
    spark: SparkSession, data_dir: str, left_roles=pairs.ACTING_ROLES, right_roles=pairs.DIRECTING_ROLES
) -> DataFrame:
    """Mean movie rating of every actor and director who worked together."""
    return pairs.actor_director_ratings(load_graph(spark, data_dir), left_roles, right_roles)


def top_pair_by_id(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The best-rated pair of people by id, with names."""
    return pairs.top_pair_by_id(load_graph(spark, data_dir), k)


def top_pair_by_name(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The best-rated pair of names."""
    return pairs.top_pair_by_name(load_graph(spark, data_dir), k)


def collaborations(spark: SparkSession, data_dir: str, year: int = collab.DEFAULT_YEAR, professions=collab.DEFAULT_PROFESSIONS) -> DataFrame:
    """Pairs on movies of a year where either person has a chosen profession."""
    return collab.collaborations(load_graph(spark, data_dir), year, professions)


def collaborations_both(spark: SparkSession, data_dir: str, year: int = collab.DEFAULT_YEAR, professions=collab.DEFAULT_PROFESSIONS) -> DataFrame:
    """As ``collaborations``, with both people holding a chosen profession."""
    return collab.collaborations(load_graph(spark, data_dir), year, professions, both=True)


def top_collaborations(spark: SparkSession, data_dir: str, year: int = collab.DEFAULT_YEAR, professions=collab.DEFAULT_PROFESSIONS, k: int = collab.DEFAULT_TOP) -> DataFrame:
    """The ten pairs with most shared movies in a year."""
    return collab.top_collaborations(load_graph(spark, data_dir), year, professions, k)


def collaborations_by_year(spark: SparkSession, data_dir: str, professions=collab.DEFAULT_PROFESSIONS) -> DataFrame:
    """``collaborations`` for every release year."""
    return collab.collaborations_by_year(load_graph(spark, data_dir), professions)


def top_collaborations_by_year(spark: SparkSession, data_dir: str, professions=collab.DEFAULT_PROFESSIONS, k: int = collab.DEFAULT_TOP) -> DataFrame:
    """The ten pairs with most shared movies in every year."""
    return collab.top_collaborations_by_year(load_graph(spark, data_dir), professions, k)


def collaborator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct co-workers per person, exact."""
    return collab.collaborator_counts(load_graph(spark, data_dir))


def approx_distinct_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct co-workers per person, estimated with a sketch."""
    return collab.approx_distinct_collaborators(load_graph(spark, data_dir))


def person_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-weighted mean rating per person name and genre."""
    return ppl.person_genre_ratings(load_graph(spark, data_dir))


def best_genre_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's best genre, stored as one CSV report sorted by name."""
    return store_best_genres(load_graph(spark, data_dir), data_dir)


def best_genre_page(spark: SparkSession, data_dir: str, page: int = 2, per_page: int = ppl.DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of the best-genre report with paging flags."""
    report = ppl.best_genre_per_person(load_graph(spark, data_dir))
    return ppl.paginate(report, ["person"], page, per_page)


def person_filmography_page(
    spark: SparkSession, data_dir: str, name: str | None = None, page: int | None = None, per_page: int = ppl.DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Every name's credits by year in pages; one name or page can be asked for."""
    return ppl.filmography_pages(load_graph(spark, data_dir), name, page, per_page)


def person_best_genre(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The single highest-rated genre of one name."""
    g = load_graph(spark, data_dir)
    return ppl.person_best_genre(g, name if name is not None else gs.name_of(g, DEFAULT_PERSON))


def person_rating_trend(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Mean rating per release year of one name's movies."""
    g = load_graph(spark, data_dir)
    return ppl.person_rating_trend(g, name if name is not None else gs.name_of(g, DEFAULT_PERSON))


def rating_trend_all_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per release year for every name."""
    return ppl.rating_trend(load_graph(spark, data_dir))


def person_profile(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """One name's best genre next to its yearly trend."""
    g = load_graph(spark, data_dir)
    return ppl.person_profiles(g, name if name is not None else gs.name_of(g, DEFAULT_PERSON))


def person_profiles_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best genre next to the yearly trend for every name."""
    return ppl.person_profiles(load_graph(spark, data_dir))


def person_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits, movies, first and last year and mean rating per person."""
    return ppl.person_career_summary(load_graph(spark, data_dir))


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by more than one person."""
    return ppl.shared_names(load_graph(spark, data_dir).people)


def separation_degrees(spark: SparkSession, data_dir: str, seed: str = DEFAULT_PERSON) -> DataFrame:
    """Fewest shared-movie links from a seed person to everyone reachable."""
    return network.separation_degrees(load_graph(spark, data_dir), seed)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of people joined by shared movies, with their sizes."""
    return network.collaboration_components(load_graph(spark, data_dir))


def connection_chain(spark: SparkSession, data_dir: str, from_person: str = DEFAULT_PERSON, to_person: str | None = None) -> DataFrame:
    """The shortest chain of shared movies from one person to another, or to the farthest one."""
    return network.connection_chain(load_graph(spark, data_dir), from_person, to_person)
