"""Source divergence against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import source_audit
from tillroll.llm.source_audit import source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string, n int, chunk string, value int"


def terms_of(text) -> list[str]:
    return re.findall(source_audit.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text))


def expected(docs, min_docs, top) -> set[tuple]:
    groups, spread = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = terms_of(text or "")
        groups[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    rows = set()
    for lang in spread:
        kept = [t for t, n in spread[lang].items() if n >= min_docs]
        sources = {s: counts for (own, s), counts in groups.items() if own == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of_lang = shares(sum(sources.values(), Counter()))
        of_source = {s: shares(counts) for s, counts in sources.items()}
        for s, own in of_source.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), item.encode()) for item, other in of_source.items() if item != s]
            marks = [(of_lang[t] - own[t], t.encode()) for t in kept if sources[s][t] and own[t] > of_lang[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                rows |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return rows


@pytest.mark.parametrize("held", [source_audit.HELD_CHUNKS, 50])
def test_equals_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(source_audit, "HELD_CHUNKS", held)
    rng = random.Random(3)
    vocabulary = ["The", "the", "(the)", "the-cat", "cat,", "Größe", "große Katze", "x1y", "中文", "7", "\U0001f600ok", "ÉTÉ", "rare", "a\x00b"]
    vocabulary += [f"w{c}." for c in "abcdefghijk"] + [f"{i}seldom{i}" for i in range(60)]
    docs = [
        (rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s2", "ß3", None]), rng.choice([" ", "\n\t", " \x0b"]).join(rng.choices(vocabulary, k=rng.randint(0, 30))))
        for _ in range(300)
    ]
    docs += [("en", "quiet", None), ("fr", "a", "too few"), ("fr", "b", ""), ("it", "alone", "one")] + [docs[0]] * 3
    table = spark.createDataFrame([(1, *row, "t", 1, "c", 2) for row in docs], SCHEMA).repartition(3)
    rows = list(map(tuple, source_divergence(table, 9, 5).collect()))
    assert len(rows) == len(set(rows))
    assert set(rows) == expected(docs, 9, 5)


def test_long_texts_are_split_in_parts(monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_BYTES", 10)
    text = b"one two\nthree " + b"x" * 50 + b" \t four "
    parts = list(source_audit._chunks(text))
    assert len(parts) > 2 and sum(parts, []) == text.split()


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
