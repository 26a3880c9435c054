"""The site's jobs give the same rows from stored and text tables as from the dumps."""

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from reelgraph.operators import people
from reelgraph.plans import catalog_jobs, stream_jobs


def write_text_dumps(spark, source, folder):
    for name in catalog_jobs.DUMPS:
        dump = spark.read.parquet(f"{source}/{name}.parquet")
        text = [F.translate(c, "\t\r\n", "   ").alias(c) if t == "string" else F.col(c) for c, t in dump.dtypes]
        dump.select(*reversed(text)).write.options(header=True, sep="\t", quote="", escapeQuotes=False, emptyValue="").options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(f"{folder}/{name}.tsv")


def test_a_second_refresh_changes_nothing(spark, data_dir):
    folder = str(data_dir / "odd")
    first = stream_jobs.refresh_graph(spark, folder).collect()
    stored = catalog_jobs.stored_graph(spark, folder)
    assert_same(stream_jobs.refresh_graph(spark, folder).collect(), first)
    again = catalog_jobs.stored_graph(spark, folder)
    for name in catalog_jobs.GRAPH_TABLES:
        assert_same(getattr(again, name).collect(), getattr(stored, name).collect(), name)


def test_one_page_is_part_of_all_pages(spark, data_dir):
    graph = catalog_jobs.load_graph(spark, str(data_dir / "odd"))
    rows = people.filmography_pages(graph, per_page=3).collect()
    name = next(r["person"] for r in rows if r["page"] == 2)
    page = people.filmography_pages(graph, name, 2, 3).collect()
    assert_same(page, [r for r in rows if r["person"] == name and r["page"] == 2])
    with pytest.raises(ValueError):
        people.filmography_pages(graph, page=0)
