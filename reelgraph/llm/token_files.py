"""Token ids as compressed binary files with an offset index.

Files are Parquet folders, so any storage that Spark reaches will do.  Each row is a
shard: the documents' ids in ascending order, one Zstandard frame per document end to end
in ``payload``, and where each frame ends.  All frames use one dictionary, trained on
serialised id arrays; its hash is kept in every shard.  One document is read by finding its
shard through the id range and decompressing a single frame.
"""

from __future__ import annotations

import functools
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgraph.llm.pieces import PieceTokens, as_runs, row_counts
from reelgraph.llm.text_blocks import Block, piece_hashes, punctuation_cuts, text_blocks, word_spans

SAMPLE_DOCS = 2_000  # texts that the dictionary is trained on, at most
SAMPLE_CHARS = 8_000  # and the longest of them
DICTIONARY_BYTES = 64 << 10
SHARD_BYTES = 4 << 20
LEVEL = 3
PIECES_AT_ONCE = 500
MARK = "\x01"  # a character that texts hardly ever have
SHARD_SCHEMA = (
    "part int, shard int, dictionary_hash string, id_bytes int, first_doc long, last_doc long, tokens_before long,"
    " n_tokens long, doc_ids array<long>, doc_tokens array<long>, frame_ends array<long>, payload binary"
)


@functools.cache  # a worker keeps its pieces from one task to the next
def word_encoder(tokenizer_path: str) -> PieceTokens:
    """Encodes words with a tokenizer that drops white space, as it would in the whole text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    mark = tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Many pieces make one text, in which the ids of a mark tell them apart."""
        texts = [p.decode() for p in pieces]
        if len(mark) != 1 or any(MARK in t for t in texts):
            return as_runs([x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        joined = [f" {MARK} ".join([*texts[at : at + PIECES_AT_ONCE], ""]) for at in range(0, len(texts), PIECES_AT_ONCE)]
        found = tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        ends = np.flatnonzero(ids == mark[0])
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    return PieceTokens(encode)


@functools.cache
def ignores_case(tokenizer_path: str) -> bool:
    """Whether the tokenizer lower-cases A to Z before all else, so that case makes no new piece."""
    from tokenizers import Tokenizer

    normalizer = Tokenizer.from_file(tokenizer_path).normalizer
    return normalizer is not None and normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase


def highest_id(tokenizer_path: str) -> int:
    """The largest id that the tokenizer gives."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_file(tokenizer_path).get_vocab(with_added_tokens=True).values())


def word_parts(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begins and ends of words, cut before punctuation, and the first part of each row."""
    begins, ends = word_spans(block)
    cuts = punctuation_cuts(block.data)
    cuts = cuts[~np.isin(cuts, begins, assume_unique=True)]
    begins, ends = np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))
    return begins, ends, np.searchsorted(begins, block.offsets)


def _encoded(batches: Iterator[pa.RecordBatch], text_col: str, tokenizer_path: str, end_id: int):
    """Document ids and the token ids of each whole text, end id included."""
    encode, fold = word_encoder(tokenizer_path), ignores_case(tokenizer_path)
    for block in text_blocks(batches, text_col):
        begins, ends, starts = word_parts(block)
        ids, lengths = encode(piece_hashes(block.data, begins, ends, fold), block.data, begins, ends)
        ends = np.cumsum(row_counts(lengths, starts))
        ids = np.insert(ids, ends, end_id)
        yield block.rows.column(0).to_pylist(), np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])


def train_dictionary(docs: DataFrame, tokenizer_path: str, id_bytes: int, end_id: int, id_col: str, text_col: str) -> bytes:
    """A dictionary from a bounded sample of short texts, chosen by the hash of their ids.

    Too few samples to train on are used as they are; without any, the dictionary is empty.
    """
    short = docs.where(F.length(text_col).between(1, SAMPLE_CHARS)).select(id_col, text_col)
    sample = short.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE_DOCS).toArrow()
    arrays = [
        x.astype(f"<u{id_bytes}").tobytes()
        for _, found in _encoded(iter(sample.to_batches()), text_col, tokenizer_path, end_id)
        for x in found
    ]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:DICTIONARY_BYTES]


SHARD_TYPE = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("dictionary_hash", pa.string()), ("id_bytes", pa.int32())]
    + [(name, pa.int64()) for name in ("first_doc", "last_doc", "tokens_before", "n_tokens")]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_tokens", "frame_ends")]
    + [("payload", pa.binary())]
)


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def _shard_writer(tokenizer_path: str, end_id: int, id_bytes: int, trained: bytes, key: str):
    """Packs a task's documents into shards of about ``SHARD_BYTES``, in their order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        press = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(trained), write_content_size=True)
        shard, before = 0, 0
        docs: list[int | None] = []
        sizes: list[int] = []
        frames: list[bytes] = []
        held = 0

        def packed() -> pa.RecordBatch:
            row = {
                "part": part, "shard": shard, "dictionary_hash": key, "id_bytes": id_bytes, "first_doc": docs[0],
                "last_doc": docs[-1], "tokens_before": before, "n_tokens": sum(sizes), "doc_ids": docs, "doc_tokens": sizes,
                "frame_ends": np.cumsum([len(f) for f in frames]), "payload": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], SHARD_TYPE)

        for names, arrays in _encoded(batches, "text", tokenizer_path, end_id):
            for name, ids in zip(names, arrays):
                frame = press.compress(ids.astype(f"<u{id_bytes}").tobytes())
                docs.append(name)
                sizes.append(len(ids))
                frames.append(frame)
                held += len(frame)
                if held >= SHARD_BYTES:
                    yield packed()
                    shard, before, held = shard + 1, before + sum(sizes), 0
                    docs, sizes, frames = [], [], []
        if docs:
            yield packed()

    return write


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 1,
    id_bytes: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the ids of every text under the new folder ``path``, in ascending order of id.

    ``end_id`` closes each document.  A null text counts as empty, so only the end id is
    written.  Rows that repeat an id are written as often as they occur; rows without an id
    come first.  ``id_bytes`` is 2 for vocabularies of up to 65,536 ids, else 4; ids that don't
    fit are refused.
    """
    highest = max(end_id, highest_id(tokenizer_path))
    if highest >= 1 << 8 * id_bytes:
        raise ValueError(f"id {highest} does not fit in {id_bytes} bytes")
    trained = train_dictionary(docs, tokenizer_path, id_bytes, end_id, id_col, text_col)
    key = xxhash.xxh3_128_hexdigest(trained)
    spark = docs.sparkSession
    spark.createDataFrame([(key, id_bytes, bytearray(trained))], "dictionary_hash string, id_bytes int, dictionary binary").write.parquet(
        f"{path}/dictionary"
    )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * texts.rdd.getNumPartitions())  # grow with the input
    ordered = texts.repartitionByRange(parts, "id")
    ordered.sortWithinPartitions("id").mapInArrow(
        _shard_writer(tokenizer_path, end_id, id_bytes, trained, key), SHARD_SCHEMA
    ).write.option("compression", "none").parquet(f"{path}/shards")


def _frames(path: str, spark: SparkSession) -> tuple[bytes, str]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    return bytes(row["dictionary"]), row["dictionary_hash"]


def map_token_files(spark: SparkSession, path: str, columns: dict[str, tuple[str, object]], shards: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, start, n_tokens and ``columns`` computed from its ids.

    ``start`` counts the ids of all documents before it.  ``columns`` maps a name to its SQL
    type and a function of the array of ids.  ``shards`` restricts what is read.
    """
    trained, key = _frames(path, spark)
    table = spark.read.parquet(f"{path}/shards")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor(dict_data=_dictionary(trained))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != key:
                    raise ValueError(f"shard {row['part']}-{row['shard']} was written with another dictionary")
                payload, begin, before = row["payload"], 0, row["tokens_before"]
                out: list[dict] = []
                for name, size, end in zip(row["doc_ids"], row["doc_tokens"], row["frame_ends"]):
                    ids = np.frombuffer(press.decompress(payload[begin:end]), f"<u{row['id_bytes']}")
                    made = {c: make(ids) for c, (_, make) in columns.items()}
                    out.append({"doc_id": name, "part": row["part"], "before": before, "n_tokens": len(ids)} | made)
                    begin, before = end, before + size
                yield pa.RecordBatch.from_pylist(out)

    kinds = "".join(f", {name} {kind}" for name, (kind, _) in columns.items())
    found = (table if shards is None else shards).mapInArrow(read, f"doc_id long, part long, before long, n_tokens long{kinds}")
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("earlier"))
    return found.join(parts, "part").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", *columns
    )


def read_tokens(spark: SparkSession, path: str, doc_id: int) -> list[list[int]]:
    """The ids of one document, once for each row it was written from."""
    near = spark.read.parquet(f"{path}/shards").where(F.lit(doc_id).between(F.col("first_doc"), F.col("last_doc")))
    found = map_token_files(spark, path, {"ids": ("array<long>", lambda ids: ids.astype(np.int64))}, near)
    return [row["ids"] for row in found.where(F.col("doc_id") == doc_id).collect()]


def crc32_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of the ids as little-endian 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
