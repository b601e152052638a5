"""Deduplication against brute force on small and odd rows."""

import random
import re
from collections import Counter

from tests.llm.conftest import prose
from tillroll.llm import chunk_dedup, components, jaccard_join, line_dedup


def test_exact_copies(odd_docs, odd_texts, no_docs):
    rows = chunk_dedup.deduplicate(odd_docs).collect()
    groups = Counter(t or "" for _, t in odd_texts)
    keep = {t or "": max((i for i, u in odd_texts if (u or "") == (t or "") and i is not None), default=None) for _, t in odd_texts}
    expected = Counter((i, keep[t or ""], groups[t or ""], i == keep[t or ""]) for i, t in odd_texts)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == expected
    assert chunk_dedup.deduplicate(no_docs).count() == 0


def test_chunks_join_to_the_text(spark, odd_docs):
    from pyspark.sql import functions as F

    cut = odd_docs.where("text is not null").select("text", chunk_dedup.chunks(F.col("text"), 16, 64).alias("chunks"))
    assert all("".join(r.chunks) == r.text and all(len(c) <= 64 for c in r.chunks) for r in cut.collect())


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def near_duplicates_by_pairs(texts):
    """Each row's doc_id, number of shingles and component, by comparing all pairs."""
    sets = [(i, shingles(t)) for i, t in texts]
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = label[a], label[b]
                label = [new if own == old else own for own in label]
    least = {own: min((i for (i, _), o in zip(sets, label) if o == own and i is not None), default=None) for own in label}
    return Counter((i, len(s), least[own]) for (i, s), own in zip(sets, label))


def test_near_duplicates(odd_docs, odd_texts):
    rows = jaccard_join.near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == near_duplicates_by_pairs(odd_texts)


def test_near_duplicates_in_a_large_group_of_edited_copies(spark):
    rng, texts = random.Random(5), []
    for i in range(300):
        words = prose(9, 150).split()
        for place in rng.sample(range(150), rng.randint(1, 5)):
            words[place] = f"edit{rng.random()}"
        texts.append((i, " ".join(words)))
    expected = near_duplicates_by_pairs(texts)
    assert 20 < len({component for _, _, component in expected}) < 280
    rows = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in rows) == expected


def test_components_of_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    found = components.components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 130)}


def test_repeated_lines_go_from_later_documents(spark, odd_docs):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "c"), (4, None), (5, "q\nr\nq\nr\ns"), (6, "")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, lines string")
    found = {r.doc_id: (r.text, r.lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    texts = {1: "a\nb\nc\nd", 2: "x\ny", 3: "c", 4: None, 5: "q\nr\ns", 6: ""}
    assert found == {i: (t, "kept") for i, t in texts.items()}
    assert line_dedup.without_repeated_lines(odd_docs).count() == odd_docs.count()


def test_a_repeated_line_goes_whatever_stands_around_it(spark):
    long_line, short, unspaced = "one line that others copy", "Short title", "没有空格的一行文字" * 4
    rows = [
        (1, f"{long_line}\n{short}\nx"), (2, long_line), (3, f"own words here\n{long_line}\nand some more"),
        (4, f"{short}\nother text below it"), (5, unspaced), (6, unspaced), (7, f"new line of text\n{long_line}\n{short}"),
        (None, "comes before all ids"), (8, "comes before all ids"), (9, "said twice in here\nb\nsaid twice in here"),
    ]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    changed = {2: "", 3: "own words here\nand some more", 6: "", 7: "new line of text", 8: "", 9: "said twice in here\nb"}
    assert {r.doc_id: r.text for r in found.collect()} == {i: changed.get(i, t) for i, t in rows}


def covered(found, doc_id):
    """Numbers of the document's words that lie in repeated passages."""
    return {i for r in found if r.doc_id == doc_id for i in range(r.start, r.end)}


def line_runs(seed: int) -> list[tuple]:
    """Texts of lines from a small stock, with headings and blank lines between."""
    rng = random.Random(seed)
    stock = [f"this is stock line {i} of many" for i in range(12)] + ["Title", "Note:", "", " - "]
    return [(i, "\n".join(rng.choices(stock, k=rng.randint(0, 12)))) for i in range(25)]


def test_repeated_lines_equal_plain_search(spark):
    rows = line_runs(1)
    lines = [(i, at, line.strip()) for i, text in rows for at, line in enumerate(text.split("\n")) if line.strip()]
    first, gone, pairs = {}, set(), set()
    for n, (one, two) in enumerate(zip(lines, lines[1:])):
        if one[0] == two[0] and max(len(one[2]), len(two[2])) < 20:
            gone |= {n, n + 1} if (one[2], two[2]) in pairs else set()
            pairs.add((one[2], two[2]))
    for n, (_, _, line) in enumerate(lines):
        own = first.setdefault(line, n)
        if own == n or len(line) < 20:
            continue
        gone.add(n)
        for step in (-1, 1):
            a, b = n + step, own + step
            while 0 <= min(a, b) and max(a, b) < len(lines):
                same_texts = lines[a][0] == lines[n][0] and lines[b][0] == lines[own][0]
                if not same_texts or lines[a][2] != lines[b][2] or len(lines[a][2]) >= 20:
                    break
                gone.add(a)
                a, b = a + step, b + step
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, at) for r in found for at in r.lines} == {lines[n][:2] for n in gone}


def test_wider_windows_find_every_run_of_their_length(spark):
    """Each repeated run loses at least its fingerprint, and what goes has an earlier copy."""
    rows, window = line_runs(2), 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    gone = {(r.doc_id, at) for r in line_dedup.repeated_lines(docs, window, min_words=0).collect() for at in r.lines}
    seen_runs, seen_lines, repeated = set(), set(), 0
    for i, text in rows:
        worded = [(at, line.strip()) for at, line in enumerate(text.split("\n")) if line.strip()]
        for k in range(len(worded) - window + 1):
            places, run = zip(*worded[k : k + window])
            if run in seen_runs:
                repeated += 1
                assert any((i, at) in gone for at in places)
            seen_runs.add(run)
        for at, line in worded:
            assert (i, at) not in gone or line in seen_lines
            seen_lines.add(line)
    assert repeated
