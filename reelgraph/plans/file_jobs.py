"""Jobs that move the catalogue through text files: CSV exports of the raw
dumps, numbered credit part files for batched loading, and their reload."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.plans.catalog_jobs import DUMPS, load_graph
from reelgraph.session import warehouse_dir
from reelgraph.sources import exports
from reelgraph.sources.csv_files import scan_csv, write_csv
from reelgraph.sources.dumps import dump_lines, dump_path

CREDIT_COLUMNS = ["tconst", "ordering", "nconst", "category", "characters"]
FIRST_IMPORTED_YEAR = 1980


def export_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, data_dir)}/exports/{name}"


def export_dumps_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrites each raw dump, all of its columns as text, as headered CSV."""
    written = []
    for name in DUMPS:
        dump = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        rows = exports.export_dump_csv(dump, export_dir(spark, data_dir, name))
        written.append((name, rows))
    return spark.createDataFrame(written, "dump STRING, rows_written BIGINT")


def credit_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit rows with their part number (1-10), in (tconst, ordering) order."""
    credits = load_graph(spark, data_dir).credits
    return exports.split_parts(credits, "tconst", ["ordering"]).select(*CREDIT_COLUMNS, "part")


def write_credit_parts(spark: SparkSession, data_dir: str) -> str:
    """Writes the ten credit part files and returns their folder."""
    path = export_dir(spark, data_dir, "credit_parts")
    exports.write_parts(credit_parts(spark, data_dir), path, ["tconst", "ordering"])
    return path


def export_credit_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits credits into ten contiguous parts, writes one CSV file per part,
    and returns the rows with their part as read back from the files."""
    path = write_credit_parts(spark, data_dir)
    return scan_csv(spark, path, exports.PART_DDL)


def union_credit_parts(spark: SparkSession, parts_dir: str) -> DataFrame:
    """Appends the exported credit part files into one credit edge set."""
    return exports.read_credit_parts(spark, parts_dir)


def convert_text_dumps(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Rewrites the tab-separated dumps as gzipped CSV and sets malformed lines aside.

    A line with as many fields as the header becomes a CSV row; any other is kept unchanged in
    a quarantine table.  Returns every line as read back from where it went.
    """
    stored = []
    for name in DUMPS:
        header, lines = dump_lines(spark, dump_path(dump_dir, name, "tsv"))
        fits = F.size("fields") == len(header)
        path, aside = export_dir(spark, dump_dir, f"converted/{name}"), export_dir(spark, dump_dir, f"malformed_lines/{name}")
        write_csv(lines.where(fits).select(*[F.col("fields")[i].alias(c) for i, c in enumerate(header)]), path, quote_all=True, compressed=True)
        lines.where(~fits).select("line").write.mode("overwrite").parquet(aside)
        columns = ", ".join(f"`{c}` STRING" for c in header)
        rows = scan_csv(spark, path, columns, line_breaks=False)
        malformed = spark.read.schema("line STRING").parquet(aside)
        stored.append(rows.select(F.lit(name).alias("dump"), F.lit("written").alias("status"), F.array(*[F.col(f"`{c}`") for c in header]).alias("fields")))
        stored.append(malformed.select(F.lit(name), F.lit("quarantined"), F.split("line", "\t", -1)))
    return reduce(DataFrame.union, stored)


def graph_import_files(spark: SparkSession, data_dir: str, min_year: int | None = FIRST_IMPORTED_YEAR) -> DataFrame:
    """Writes the cleaned movies, people and ten parts of credits as CSV files for a graph database.

    Movies before ``min_year`` are left out with their credits and the people only they have.
    Each file is a folder, so many tasks can write it.  Returns the rows as read back.
    """
    graph, root = load_graph(spark, data_dir, min_year=min_year), export_dir(spark, data_dir, "graph_import")
    tables = {
        "title.basics_cleaned.csv": graph.movies.withColumn("genres", F.array_join("genres", ",")),
        "name.basics_cleaned.csv": graph.people.withColumns({c: F.array_join(c, ",") for c in ("primaryProfession", "knownForTitles")}),
    }
    found = []

    def read_back(path: str, columns: list[str], more: str, file) -> None:
        rows = scan_csv(spark, path, ", ".join(f"{c} STRING" for c in columns) + more)
        found.append(rows.select(file.alias("file"), F.array(*[F.nullif(F.col(c), F.lit("")) for c in columns]).alias("fields")))

    for file, table in tables.items():
        write_csv(exports.as_text(table), f"{root}/{file}")
        read_back(f"{root}/{file}", table.columns, "", F.lit(file))
    parts = exports.split_parts(graph.credits, "tconst", ["ordering"])
    file = F.concat(F.lit("title.principals_cleaned_part"), F.col("part"), F.lit(".csv"))
    named = parts.repartitionByRange("part", "tconst").sortWithinPartitions("part", "tconst", "ordering").withColumn("file", file)
    write_csv(exports.as_text(named.select(*CREDIT_COLUMNS, "file")), f"{root}/credits", partition_by=["file"])
    read_back(f"{root}/credits", CREDIT_COLUMNS, ", file STRING", F.col("file"))
    return reduce(DataFrame.union, found)
