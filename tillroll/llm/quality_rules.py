"""Quality rules learned as a decision list.

Text statistics are computed with DataFrame functions. Labelled documents are
reduced to counts per cell of a grid over those statistics; sequential covering
then grows conjunctions of thresholds on one part of the labels, prunes them on
the other, and the rules become one ordered ``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import documents, stored, whole_text

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Ratios that rules may test, from the counts of :func:`text_statistics`.
RATIOS = {
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "capital_share": "n_capitals / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_lines_per_word": "n_dup_lines / n_words",
    "chars_per_word": "word_chars / n_words",
}
#: Bins per ratio; the grid has at most BINS ** len(RATIOS) cells, whatever the input's size.
BINS = 5


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` loops over it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words found at least twice in the text."""

    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return with_value(places, lambda p: _covered_by_repeats(p, window))

    def of_hashes(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    def windows(each: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(each) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(each, i + k) for k in range(window)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < window, F.lit(0)).otherwise(
        with_value(hashed, lambda each: with_value(windows(each), of_hashes))
    )


def _covered_by_repeats(places: Column, window: int) -> Column:
    """Positions covered by windows whose hash has an equal neighbour in sorted order."""
    repeated = F.filter(
        places,
        lambda p, j: (F.get(places, j + 1)["h"] == p["h"]) | ((j > 0) & (F.get(places, j - 1)["h"] == p["h"])),
    )
    starts = F.array_sort(F.transform(repeated, lambda p: p["i"]))
    return with_value(
        starts,
        lambda s: F.aggregate(
            F.transform(s, lambda at, j: F.least(F.lit(window), F.coalesce(F.get(s, j + 1) - at, F.lit(window)))),
            F.lit(0),
            lambda total, n: total + n,
        ),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and a struct ``statistics`` of counts over the whole text.

    A word is a run of characters other than blanks, tabs and line breaks. n_words;
    word_chars (code points in words); n_symbols (``#*$%&|<>``); n_dup_lines (lines with
    a word that equal an earlier line); n_repeat_words (words in 8-word runs found at
    least twice); n_marks (``!?``); n_capitals. A null text counts as empty, with zeros.
    """
    text = whole_text()

    def length_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    def from_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words")
        )

    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn(
        "statistics",
        F.struct(
            with_value(words, from_words).alias("of_words"),
            length_without(SPACES).alias("word_chars"),
            length_without(r"[^#*$%&|<>]+").alias("n_symbols"),
            with_value(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            length_without(r"[^!?]+").alias("n_marks"),
            length_without(r"[^\p{Lu}]+").alias("n_capitals"),
        ),
    )
    inner = F.col("statistics")
    return counted.withColumn(
        "statistics",
        F.struct(
            inner["of_words"]["n_words"].alias("n_words"),
            *[inner[c].alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")],
            inner["of_words"]["n_repeat_words"].alias("n_repeat_words"),
            inner["n_marks"].alias("n_marks"),
            inner["n_capitals"].alias("n_capitals"),
        ),
    )


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short to judge, or more than 30 % of the words lie in repeated runs."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


@dataclass(frozen=True)
class Condition:
    """``ratio`` at least (or below) ``threshold``; ``edge`` is the threshold's bin."""

    ratio: str
    at_least: bool
    edge: int
    threshold: float

    def holds(self, cell: tuple[int, ...]) -> bool:
        return (cell[list(RATIOS).index(self.ratio)] >= self.edge) == self.at_least

    def sql(self) -> str:
        return f"({RATIOS[self.ratio]}) {'>=' if self.at_least else '<'} {self.threshold!r}D"


Rule = tuple[Condition, ...]
#: Bad and good documents of a cell, for growing and for pruning.
Cells = dict[tuple[int, ...], tuple[int, int, int, int]]


def _counts(cells: Cells, rule: Rule, part: int) -> tuple[int, int]:
    """Bad and good documents that ``rule`` covers; part 0 grows rules, part 1 prunes them."""
    inside = [n for cell, n in cells.items() if all(c.holds(cell) for c in rule)]
    return sum(n[2 * part] for n in inside), sum(n[2 * part + 1] for n in inside)


def _precision(bad: int, good: int) -> float:
    return (bad + 1) / (bad + good + 2)


def _grow(cells: Cells, candidates: list[Condition], max_conditions: int) -> Rule:
    """Add the condition with the largest gain in purity per covered bad document."""
    from math import log2

    rule: Rule = ()
    while len(rule) < max_conditions:
        before = _precision(*_counts(cells, rule, 0))

        def gain(c: Condition) -> float:
            bad, good = _counts(cells, (*rule, c), 0)
            return bad * (log2(_precision(bad, good)) - log2(before))

        best = max(candidates, key=gain, default=None)
        if best is None or gain(best) <= 0:
            break
        rule = (*rule, best)
        if _counts(cells, rule, 0)[1] == 0:
            break
    return rule


def _prune(cells: Cells, rule: Rule) -> Rule:
    """Drop last conditions while that doesn't lower (bad - good) / (bad + good) on the held part."""

    def worth(r: Rule) -> float:
        bad, good = _counts(cells, r, 1)
        return (bad - good) / max(bad + good, 1)

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())


def cover(
    cells: Cells, edges: dict[str, list[float]], min_precision: float = 0.95, max_rules: int = 12, max_conditions: int = 3
) -> list[Rule]:
    """Learn rules one after another, each on what the earlier ones leave.

    A rule is accepted while at least ``min_precision`` of the documents that it
    covers, on either part of the labels, are bad.
    """
    candidates = [
        Condition(ratio, at_least, i + 1, edge)
        for ratio, own in edges.items()
        for i, edge in enumerate(own)
        for at_least in (True, False)
    ]
    rules: list[Rule] = []
    cells = dict(cells)
    while len(rules) < max_rules:
        rule = _prune(cells, _grow(cells, candidates, max_conditions))
        grown, held = _counts(cells, rule, 0), _counts(cells, rule, 1)
        bad, good = grown[0] + held[0], grown[1] + held[1]
        if not rule or bad < 3 or bad < min_precision * (bad + good) or held[0] < min_precision * sum(held):
            break
        rules.append(rule)
        cells = {cell: n for cell, n in cells.items() if not all(c.holds(cell) for c in rule)}
    return rules


def learn_rules(measured: DataFrame, labels: DataFrame, **options) -> list[Rule]:
    """Learn what marks documents with ``quality`` 0 from all labelled documents.

    ``measured`` has doc_id and the counts; documents that fail the base rules teach
    nothing. Without labels of both kinds there are no rules. Only the grid's counts
    reach the driver: at most ``BINS ** len(RATIOS)`` rows.
    """
    told = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    usable = measured.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    known = usable.join(told, "doc_id").select(
        "quality", (F.crc32(F.col("doc_id").cast("string")) % 3 == 0).alias("held"), *[F.expr(v).alias(k) for k, v in RATIOS.items()]
    )
    shares = [0.02, 0.9, 0.99]
    found = known.groupBy("quality").agg(*[F.percentile_approx(k, shares, 10_000).alias(k) for k in RATIOS]).collect()
    by_class = {row["quality"]: row for row in found}
    if not {0, 1} <= by_class.keys():
        return []
    edges = {k: _edges(by_class[0][k], by_class[1][k]) for k in RATIOS}
    bins = [sum((F.col(k) >= F.lit(edge)).cast("int") for edge in own) if own else F.lit(0) for k, own in edges.items()]

    def tally(bad: bool, held: bool) -> Column:
        return F.count_if((F.col("quality") == (0 if bad else 1)) & (F.col("held") == held))

    grid = known.groupBy(*[b.alias(k) for b, k in zip(bins, RATIOS)]).agg(
        tally(True, False), tally(False, False), tally(True, True), tally(False, True)
    )
    n = len(RATIOS)
    return cover({tuple(row[:n]): tuple(row[n:]) for row in grid.collect()}, edges, **options)


def _edges(bad: list[float], good: list[float]) -> list[float]:
    """At most ``BINS - 1`` thresholds, where bad documents leave the range of the good ones."""
    low, high = good[0], good[-1]
    edges = {(bad[0] + low) / 2} if bad[0] < low else set()
    # close to the good documents, since kinds of bad ones lie at different distances
    over = next((value for value in bad[1:] if value > high), high)
    if over > high:
        edges |= {high + (over - high) * part for part in (1 / 16, 1 / 4, 1 / 2)}
    return sorted(edges)


def rejected_by(rules: list[Rule]) -> Column:
    """The decision list as one ordered expression: the number of the first rule that holds, or null."""
    if not rules:
        return F.lit(None).cast("int")
    branches = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {i + 1}" for i, rule in enumerate(rules))
    return F.expr(f"CASE WHEN n_words = 0 THEN NULL {branches} END")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document: doc_id, the counts, base_failed, rule and kept.

    ``rule`` is the number of the learned rule that rejects the document. Null and
    empty texts have no words and fail the base rules. Rows with repeated or null ids
    are judged one by one; other columns are ignored.
    """
    measured = stored(text_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics.*"), "text-statistics")
    rules = learn_rules(measured, labels)
    judged = measured.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
    return judged.withColumn("rule", rejected_by(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all ``documents``, learned from ``labels``; see :func:`judge`."""
    return judge(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the base rules and the learned rules keep, unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    measured = stored(text_statistics(rows).select("row", "doc_id", "statistics.*"), "text-statistics")
    rules = learn_rules(measured, labels)
    good = ~base_failed(F.col("n_words"), F.col("n_repeat_words")) & rejected_by(rules).isNull()
    return measured.where(good).select("row.*")
