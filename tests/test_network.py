"""Degrees of separation and components against a plain breadth-first search."""

from collections import defaultdict, deque

from reelgraph.operators import network
from reelgraph.operators.catalog import build_graph
from reelgraph.plans.catalog_jobs import load_graph


def _links(graph):
    by_movie = defaultdict(set)
    for r in graph.credits.select("tconst", "nconst").collect():
        by_movie[r.tconst].add(r.nconst)
    links = defaultdict(set)
    for people in by_movie.values():
        for a in people:
            links[a] |= people - {a}
    return links


def _bfs(links, seed):
    dist = {seed: 0}
    queue = deque([seed])
    while queue:
        x = queue.popleft()
        for y in links[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                queue.append(y)
    return dist


def test_separation_degrees_match_bfs(spark, data_dir):
    graph = load_graph(spark, str(data_dir / "sf0.001"))
    links = _links(graph)
    people = {r.nconst for r in graph.people.select("nconst").collect()}
    seed = sorted(people)[0]
    got = {r.nconst: r.distance for r in network.separation_degrees(graph, seed).collect()}
    assert got == _bfs(links, seed)


def test_unknown_seed_gives_nothing(spark, data_dir):
    graph = load_graph(spark, str(data_dir / "odd"))
    assert network.separation_degrees(graph, "nm-not-a-person").count() == 0


def plain_chain(links, start, end):
    """The people on the first of all shortest chains, by id."""
    left = _bfs(links, end)
    if start not in left:
        return []
    chain = [start]
    while chain[-1] != end:
        chain.append(min(p for p in links[chain[-1]] if left.get(p) == left[chain[-1]] - 1))
    return chain


def test_chains_are_the_first_of_the_shortest(spark, data_dir):
    graph = load_graph(spark, str(data_dir / "sf0.001"))
    links, on = _links(graph), defaultdict(set)
    for r in graph.credits.select("tconst", "nconst").collect():
        on[r.nconst].add(r.tconst)
    people = sorted(r.nconst for r in graph.people.select("nconst").collect())
    start = max(people, key=lambda p: len(links[p]))
    distance = _bfs(links, start)
    farthest = min(distance, key=lambda p: (-distance[p], p))
    alone = next((p for p in people if p not in distance), "nm-nobody")
    for end, want in ((None, plain_chain(links, start, farthest)), (start, [start]), (alone, []), ("nm-nobody", [])):
        rows = network.connection_chain(graph, start, end).collect()
        assert [r.nconst for r in rows] == want and [r.step for r in rows] == list(range(len(want)))
        for before, row in zip(rows, rows[1:]):
            assert row.tconst == min(on[before.nconst] & on[row.nconst]) and row.primaryTitle is not None
    assert len(plain_chain(links, start, farthest)) > 2


def test_a_chain_takes_one_pass_over_the_credits(spark):
    # Made-up people p0 to p5 in a row, each sharing a movie with the next.
    n = 5
    titles = [(f"t{i}", "movie", f"Title {i}", "2000", "90", "Drama") for i in range(n)]
    credits = [(f"t{i}", k, f"p{i + k}", "actor", "\\N", "\\N") for i in range(n) for k in (0, 1)]
    names = [(f"p{i}", f"Name {i}", "actor", "\\N") for i in range(n + 1)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    columns = "tconst STRING, ordering INT, nconst STRING, category STRING, job STRING, characters STRING"
    graph = build_graph(
        spark.createDataFrame(titles, "tconst STRING, titleType STRING, primaryTitle STRING, startYear STRING, runtimeMinutes STRING, genres STRING"),
        spark.createDataFrame([(f"t{i}", 7.0, 5000) for i in range(n)], "tconst STRING, averageRating DOUBLE, numVotes BIGINT"),
        spark.createDataFrame(credits, columns).mapInArrow(counted, columns),
        spark.createDataFrame(names, "nconst STRING, primaryName STRING, primaryProfession STRING, knownForTitles STRING"),
    )
    rows = network.connection_chain(graph, "p0").collect()
    assert [(r.step, r.nconst, r.tconst) for r in rows] == [(i, f"p{i}", f"t{i - 1}" if i else None) for i in range(n + 1)]
    assert read.value == len(credits)
    search = network.LinkSearch(graph, "p2")
    assert sum(links.count() for links in search.links) == len(credits)


def test_components_match_bfs(spark, data_dir):
    graph = load_graph(spark, str(data_dir / "odd"))
    links = _links(graph)
    people = sorted(r.nconst for r in graph.people.select("nconst").collect())
    expected = {}
    for p in people:
        if p in expected:
            continue
        group = set(_bfs(links, p))
        name = min(group)
        for q in group:
            expected[q] = (name, len(group))
    got = {r.nconst: (r.component, r.component_size) for r in network.collaboration_components(graph).collect()}
    assert got == expected
