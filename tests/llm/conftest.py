"""Small documents with odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, row string, label string, n int, text_hash string"


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgilmnoprstu", k=rng.randint(2, 8))) for _ in range(n_words)]
    return "".join(w + (".\n" if i % 9 == 8 else " ") for i, w in enumerate(words)).strip()


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple]:
    long_text = prose(1, 30_000)
    copy = prose(2, 120)
    edited = copy.split(" ")
    edited[40] = "changed"
    rows = [
        (1, copy), (2, copy), (3, " ".join(edited)), (3, " ".join(edited)), (4, None), (5, ""), (6, " \n\t "), (None, copy),
        (7, long_text), (8, "one two"), (9, "one two"), (10, "x" * 3000), (11, "Ünïcödé <|endoftext|> 中文  two\n\nlines\t."),
        (12, "same same " * 300), (13, prose(3, 100) + "\n" + copy), (14, prose(4, 80)),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Documents with clashing extra columns."""
    return spark.createDataFrame([(i, t, "r", "l", 1, "h") for i, t in odd_texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
