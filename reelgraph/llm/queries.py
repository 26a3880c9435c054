"""The document operators applied to whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    license_scan,
    main_text,
    mixing,
    near_dedup,
    quality,
    ranked_search,
    repeated_passages,
    secret_scan,
    token_files,
)
from reelgraph.llm.documents import n_words
from reelgraph.session import shared_dir


# Phrases that name a licence whatever else is said of it, and their labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files in a new folder; list what the files hold."""
    path = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.map_token_files(spark, path, {"ids_crc32": ("long", token_files.crc32_of_ids)})


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, linked into groups."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=3, share=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    found = quality.judge_quality(table(spark, folder, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("doc_id", *counts, "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of half as many words again takes of each document, sources weighing 5, 2, 1."""
    plan = mixing.mixing_plan(table(spark, folder, "documents"), n_words(F.col("text")), mixing.cycled_weights)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again; return digests of both."""
    columns = {
        "n_tokens": ("long", lambda bpe, ids, text: len(ids)),
        "ids_sha256": ("string", lambda bpe, ids, text: hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()),
        "decoded_sha256": ("string", lambda bpe, ids, text: hashlib.sha256(bpe.decode(ids)).hexdigest()),
    }
    return byte_bpe.map_token_ids(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), columns)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the basic kinds and the places of all."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    basic = [rule.kind for rule in secret_scan.RULES[:3]]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS long) AS n_{kind}") for kind in basic]
    base = "filter(spans, s -> s.kind IN ({}))".format(", ".join(f"'{kind}'" for kind in basic))
    return found.select(
        "doc_id", *counts, F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans")
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of an earlier one, and a digest of the rest."""
    found = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those with a label."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    network = language_id.train_language_network(docs.where(~held_out))
    found = language_id.identify_language(docs, network)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names: places of the common phrases, and labels of all."""
    found = license_scan.find_licenses(table(spark, folder, "documents"), LICENSE_PHRASES)
    listed = "array_join(array_sort(array_distinct(transform({}, s -> s.label))), ',')"
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.expr("CAST(array_min(phrases.start) AS long)").alias("first_word"),
        F.expr("CAST(array_max(phrases.start) AS long)").alias("last_word"),
        F.expr(listed.format("phrases")).alias("base_labels"),
        F.expr(listed.format("concat(phrases, licenses)")).alias("labels"),
        F.expr("greatest({}, {})".format(*map(license_scan.certainty_sql, ("phrases", "licenses")))).alias("score"),
    )


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
