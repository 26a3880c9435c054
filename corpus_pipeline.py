"""From crawled documents to token ids: the document operators one after the other.

Each stage takes all documents that the one before it kept.  Its result is written to the
shared folder and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup
from reelgraph.llm.documents import n_words
from reelgraph.llm.queries import tokenizer_file
from reelgraph.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any letter go."""
    return language_id.drop_unknown_languages(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles stays."""
    return near_dedup.drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated until their sources have their share of the mix."""
    return mixing.mix_sources(docs, n_words(F.col("text")), mixing.cycled_weights)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix, and whether they decode to the same text."""
    columns = {
        "tokens": ("array<int>", lambda bpe, ids, text: ids.astype(np.int32)),
        "n_tokens": ("long", lambda bpe, ids, text: len(ids)),
        "decodes": ("boolean", lambda bpe, ids, text: bpe.decode(ids) == text),
    }
    return byte_bpe.map_token_ids(docs, tokenizer_file("byte_bpe_50k.json"), columns, keep=("doc_id", "lang", "source"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("mixing sources", mix_by_source),
    ("byte-level encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
