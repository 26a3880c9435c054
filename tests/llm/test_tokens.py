"""Token ids against the tokenizers library, and files read back."""

import os
import random
import time

import numpy as np
import pytest

from reelgraph.llm import byte_bpe, token_files


def library_ids(path, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return tokenizer, [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_byte_bpe_encodes_and_decodes_like_the_library(docs, no_docs, rows, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer, want = library_ids(path, [r[1] for r in rows])
    columns = {
        "ids": ("array<long>", lambda bpe, ids, text: ids.astype(np.int64)),
        "decoded": ("string", lambda bpe, ids, text: bpe.decode(ids).decode()),
    }
    got = {r["doc_id"]: r for r in byte_bpe.map_token_ids(docs, path, columns).collect()}
    assert {i: r["ids"] for i, r in got.items()} == {r[0]: ids for r, ids in zip(rows, want)}
    assert all(r["decoded"] == tokenizer.decode(r["ids"], skip_special_tokens=False) for r in got.values())
    assert byte_bpe.map_token_ids(no_docs, path, columns).count() == 0


def test_long_pieces_merge_the_leftmost_lowest_pair(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    pick = random.Random(4)
    texts = ["a" * 1000, "a" * 1001, "ab" * 700, "é" * 333, "x", "the" * 2000, *("".join(pick.choices("aeinrst", k=n)) for n in (511, 512, 513, 5000))]
    ids, lengths = byte_bpe.ByteBpe(path).encode([t.encode() for t in texts])
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == library_ids(path, texts)[1]


def test_very_long_pieces_take_little_time(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    text = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    tokenizer = byte_bpe.ByteBpe(path)
    start = time.perf_counter()
    ids, _ = tokenizer.encode([text.encode()])
    assert time.perf_counter() - start < 5
    assert ids.tolist() == library_ids(path, [text])[1][0]


def test_token_files_hold_every_document_in_order(spark, docs, rows, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    ordered = sorted(rows, key=lambda r: r[0])
    want = [ids + [1] for ids in library_ids(path, [r[1] for r in ordered])[1]]
    out = str(tmp_path / "tokens")
    token_files.write_token_files(docs, out, path)
    read = token_files.map_token_files(spark, out, {"ids": ("array<long>", lambda ids: ids.astype(np.int64))})
    got = read.orderBy("doc_id").collect()
    assert [(r["doc_id"], r["ids"]) for r in got] == [(r[0], ids) for r, ids in zip(ordered, want)]
    assert [r["start"] for r in got] == np.concatenate([[0], np.cumsum([len(w) for w in want])[:-1]]).tolist()
    assert token_files.read_tokens(spark, out, ordered[3][0]) == [want[3]]
    assert token_files.read_tokens(spark, out, -5) == []


def test_ids_that_do_not_fit_are_refused(docs, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    for settings in ({"end_id": 70_000}, {"id_bytes": 1}):
        with pytest.raises(ValueError):
            token_files.write_token_files(docs, str(tmp_path / "tokens"), path, **settings)
    assert not (tmp_path / "tokens").exists()


def test_no_documents_make_empty_token_files(spark, no_docs, tokenizers_dir, tmp_path):
    out = str(tmp_path / "tokens")
    token_files.write_token_files(no_docs, out, os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    assert token_files.map_token_files(spark, out, {"size": ("long", len)}).count() == 0
