"""reelgraph: movie-catalogue analytics on Spark DataFrames.

Raw title, rating, credit and name dumps are cleaned into a person-to-movie
graph held as three DataFrames (``movies``, ``people``, ``credits``).  Reports,
graph searches, collaboration rankings, per-person statistics, a rating-band
classifier and streaming upkeep of ratings are all expressed as Spark jobs over
those tables.
"""

from reelgraph.operators.catalog import Graph, build_graph

__all__ = ["Graph", "build_graph"]
