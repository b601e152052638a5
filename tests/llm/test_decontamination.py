"""Benchmark passages against a plain search for every window."""

import random
import re

import pytest

from tests.llm.conftest import SCHEMA, prose
from tillroll.llm import decontamination
from tillroll.llm.decontamination import WINDOW, find_benchmark, without_benchmark


def words_of(text) -> list[str]:
    return re.findall(decontamination.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items) -> tuple[int, int, list[str]]:
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        k = min(len(own), WINDOW)
        windows = {tuple(own[i : i + k]) for i in range(len(own) - k + 1)} if own else set()
        for at in range(len(words) - k + 1):
            if tuple(words[at : at + k]) in windows:
                hit |= set(range(at, at + k))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def items():
    long_item = prose(50, 900)
    return [
        (1, prose(51, 25)), (2, prose(52, 12)), (2, prose(53, 14)), (30, "Short Item: größe 7"), (4, None), (5, "... !"),
        (6, long_item), (7, long_item), (8, prose(51, 25) + " and more"), (9, "two"),
    ]


@pytest.fixture(scope="module")
def texts(items):
    rng = random.Random(5)
    parts = [item for _, item in items if item] + [prose(s, 30) for s in range(60, 75)]
    pieces = [" ".join(p.split()[rng.randint(0, 9) :]) for p in parts] + parts
    made = [" / ".join(rng.choices(pieces, k=rng.randint(1, 4))) for _ in range(60)]
    made = [t.upper() if i % 7 == 0 else t.replace(" ", "-\n") if i % 7 == 1 else t for i, t in enumerate(made)]
    return [*made, made[0], "short item", "x short ITEM größe, 7", "short item GRÖSSE 7", None, "", "two", prose(50, 900) * 3, "é" * 3000 + " two"]


@pytest.mark.parametrize("part_chars", [decontamination.PART_CHARS, 3000])
def test_equals_search_for_every_window(spark, items, texts, part_chars):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i % 50, t, "r", "l", 1, "h") for i, t in enumerate(texts)], SCHEMA).coalesce(2)
    rows = find_benchmark(docs, benchmark, part_chars).collect()
    assert [(r.row.doc_id, r.row.text) for r in rows] == [(i % 50, t) for i, t in enumerate(texts)]
    for row, text in zip(rows, texts):
        assert (row.n_words, row.n_hit, row.items) == expected(text, items)
        assert all(len(words_of(text[s.start : s.stop])) == s.last_word - s.first_word for s in row.spans)


def test_removal_of_passages_and_documents(spark, items):
    benchmark = spark.createDataFrame(items[:1], "item_id long, text string")
    clean = [(1, "all clean"), (2, None), (3, ""), (3, "")]
    docs = spark.createDataFrame([(i, t, "r", "l", 1, "h") for i, t in [*clean, (4, f"中 before {items[0][1]} after")]], SCHEMA)
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert [(r.doc_id, r.text) for r in kept.collect()] == [*clean, (4, "中 before  after")]
    assert [(r.doc_id, r.text) for r in without_benchmark(docs, benchmark, whole_documents=True).collect()] == clean


def test_empty_tables(spark, items, no_docs):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert find_benchmark(no_docs, benchmark).count() == 0
    docs = spark.createDataFrame([(1, "some words", "r", "l", 1, "h")], SCHEMA)
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_benchmark(docs, benchmark.limit(0)).collect()] == [(2, 0, [])]


def test_equal_hashes_of_other_words_are_no_hit():
    windows = decontamination.Windows([("1", "one two three")])
    (found,) = windows.tables[3][0].tolist()
    assert windows.items(3, found, "one two three") == {"1"}
    assert windows.items(3, found, "one two four") == set()
