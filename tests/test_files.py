"""CSV text keeps every value and row; numbered parts are contiguous."""

from collections import Counter

from reelgraph.plans.catalog_jobs import DUMPS, load_graph
from reelgraph.plans.file_jobs import convert_text_dumps, graph_import_files
from reelgraph.sources.exports import export_dump_csv, split_parts

# Made-up cells shaped like the hard cases of real dumps: a leading quote,
# commas, a line break, outer spaces, 'NA', the null marker, empty text, null.
ODD_TEXT = ['"Quoted" start', "a, b", "two\nlines", "  padded  ", "NA", "\\N", "", None, "plain", "plain"]


def test_parts_are_contiguous_and_sized(spark):
    rows = [(f"tt{t:03d}", o) for t in range(23) for o in range(1, 1 + t % 4)]
    rows += rows[:3]  # repeated rows stay
    df = spark.createDataFrame(rows, "tconst STRING, ordering INT")
    got = split_parts(df, "tconst", ["ordering"]).collect()
    n, size = len(rows), len(rows) // 10
    counts = Counter(r.part for r in got)
    assert all(counts[p] == size for p in range(1, 10)) and counts[10] == n - 9 * size
    assert Counter((r.tconst, r.ordering) for r in got) == Counter(rows)
    for p in range(1, 10):
        assert max(r.tconst for r in got if r.part == p) <= min(r.tconst for r in got if r.part == p + 1)


def test_fewer_rows_than_parts_go_to_the_last(spark):
    df = spark.createDataFrame([("tt1", 1), ("tt2", 1)], "tconst STRING, ordering INT")
    assert {r.part for r in split_parts(df, "tconst", ["ordering"]).collect()} == {10}


def test_parts_with_one_movie_holding_most_rows(spark):
    rows = [("tt500", o) for o in range(1, 61)] + [("tt500", 7)] * 5 + [(f"tt{t:03d}", 1) for t in range(20)]
    df = spark.createDataFrame(rows, "tconst STRING, ordering INT")
    got = Counter((r.tconst, r.ordering, r.part) for r in split_parts(df, "tconst", ["ordering"]).collect())
    ordered, size = sorted(rows), len(rows) // 10
    want = Counter((t, o, min(i // size, 9) + 1) for i, (t, o) in enumerate(ordered))
    assert got == want


# Made-up lines of a dump: right ones, too short, too long, blank, and with characters that CSV quotes.
DUMP_LINES = ["t1\ta \"b\", c\t ", "t2\tonly", "t3\tx\ty\tz", "", "\t\t", 't4\t"open\t\\N', "t1\ta \"b\", c\t "]


def test_no_line_of_a_text_dump_is_lost(spark, tmp_path):
    for name in DUMPS:
        (tmp_path / f"{name}.tsv").mkdir()
        for part in "ab":  # each file has the header
            (tmp_path / f"{name}.tsv" / part).write_text("\n".join(["id\tone\ttwo", *DUMP_LINES]) + "\n")
    got = convert_text_dumps(spark, str(tmp_path)).collect()
    want = Counter((name, "written" if line.count("\t") == 2 else "quarantined", tuple(line.split("\t"))) for name in DUMPS for line in 2 * DUMP_LINES)
    assert Counter((r.dump, r.status, tuple(r.fields)) for r in got) == want


def test_all_years_are_imported_on_request(spark, data_dir):
    folder = str(data_dir / "odd")
    files = Counter(r.file for r in graph_import_files(spark, folder, min_year=None).collect())
    graph = load_graph(spark, folder)
    assert len(files) == 12
    assert (files["title.basics_cleaned.csv"], files["name.basics_cleaned.csv"]) == (graph.movies.count(), graph.people.count())
    assert sum(n for file, n in files.items() if "principals" in file) == graph.credits.count()
