"""Small made-up documents with the odd rows that real tables have."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, id long, window int"


def made_up_rows() -> list[tuple]:
    """Texts with copies, near copies, shared passages, no words, odd spaces and nulls."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice(("ka", "Lo", "mi", "é", "ren", "s,")) for _ in range(pick.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(120), text(40)
    near = base.split(" ")
    near[60] = "changed"
    texts = [
        base, base + " ", " ".join(near), base.replace(" ", "\n", 5), text(30) + "\n" + passage + "\n" + text(9), passage + " " + text(20),
        None, "", " \t\n ", "one", "one", "One", "two words", " x  y", "a b " * 60, "line\nline\nline\nother", "<|endoftext|> it's <|endoftext|>",
        'api_key = "0123456789abcdef0123456789"', "日本語 \U0001f44d\U0001f3fd ok", text(6000), *(text(pick.randint(1, 60)) for _ in range(40)),
    ]  # invented texts and an invented key
    rows = [(i * 7, t, None if i % 9 == 0 else "xy"[i % 2], None if i % 11 == 0 else f"s{i % 4}", "theirs", -1, 1) for i, t in enumerate(texts)]
    pick.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
