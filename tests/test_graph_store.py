"""The stored graph reads back exactly what the cleaning builds."""

from collections import Counter

from reelgraph.plans import catalog_jobs


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_stored_graph_equals_built_graph(spark, data_dir):
    folder = str(data_dir / "odd")
    counts = {r.table_name: r.row_count for r in catalog_jobs.ingest_graph(spark, folder).collect()}
    built, stored = catalog_jobs.load_graph(spark, folder), catalog_jobs.stored_graph(spark, folder)
    for name in ("movies", "people", "credits"):
        want = _rows(getattr(built, name))
        got = _rows(getattr(stored, name).select(*getattr(built, name).columns))
        assert got == want, name
        assert counts[name] == sum(want.values())


def test_rerun_commits_a_new_version_without_duplicates(spark, data_dir):
    folder = str(data_dir / "odd")
    first = {r.table_name: r.row_count for r in catalog_jobs.ingest_graph(spark, folder).collect()}
    second = {r.table_name: r.row_count for r in catalog_jobs.ingest_graph(spark, folder).collect()}
    assert first == second
    assert catalog_jobs.stored_graph(spark, folder).credits.count() == first["credits"]
