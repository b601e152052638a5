"""Toxicity scores from a weighted finite-state pattern grammar.

Small transducers for negation, reported speech and address are composed into one
machine that reads a clause word by word and weighs each insult or threat by what
stands around it. Which words insult is learned from labelled documents, as are the
weights that turn a document's matched clauses into a score between 0 and 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import columns, documents, map_batches, stored, whole_text

#: Function words in English, German, French and Spanish.
TARGETS = "you your yours du dich dir dein deine ihr euch tu toi ton vous votre tú ti usted ustedes".split()
NEGATIONS = "not no never nor nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTS = "said says wrote quoted claimed sagte schrieb behauptete dit écrit dijo escribió".split()
THREATS = "kill hurt destroy murder töten vernichten umbringen tuer détruire matar destruir".split()

WORD, TARGET, NEGATION, REPORT, THREAT, INSULT = range(6)
#: Labelled documents that teach the words and weights, at most.
MAX_TAUGHT = 15_000
MAX_TERMS = 200
HEAD = 4
PREDICTED_FROM = 0.3

_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_HEADS = re.compile(rf"(?<![^\W\d_])[^\W\d_]{{{HEAD}}}")


@dataclass(frozen=True)
class Transducer:
    """States 0 to n-1, from 0; ``step[state][symbol]`` is the next state and a factor for hits."""

    step: tuple[tuple[tuple[int, float], ...], ...]


def memory_of(opener: int, span: int, factor: float) -> Transducer:
    """After ``opener``, hits within the next ``span`` words are multiplied by ``factor``."""

    def move(left: int, symbol: int) -> tuple[int, float]:
        return (span if symbol == opener else max(left - 1, 0)), (factor if left else 1.0)

    return Transducer(tuple(tuple(move(left, symbol) for symbol in range(6)) for left in range(span + 1)))


def compose(*parts: Transducer) -> Transducer:
    """One machine that runs all parts side by side and multiplies their factors."""
    states = list(product(*[range(len(p.step)) for p in parts]))
    number = {state: i for i, state in enumerate(states)}

    def move(state: tuple[int, ...], symbol: int) -> tuple[int, float]:
        moves = [p.step[own][symbol] for p, own in zip(parts, state)]
        return number[tuple(to for to, _ in moves)], float(np.prod([factor for _, factor in moves]))

    return Transducer(tuple(tuple(move(state, symbol) for symbol in range(6)) for state in states))


#: Negated and reported hits weigh less, those shortly after an address more.
GRAMMAR = compose(memory_of(NEGATION, 2, 0.6), memory_of(REPORT, 8, 0.6), memory_of(TARGET, 4, 1.5))


class Matcher:
    """Finds clauses with insults or threats; ``terms`` are words, or word beginnings that end in ``*``."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.whole = {t: weight for t, weight in terms.items() if not t.endswith("*")}
        self.beginnings = {t[:-1]: weight for t, weight in terms.items() if t.endswith("*")}
        self.lengths = sorted({len(t) for t in self.beginnings})
        self.symbols = {
            word: symbol
            for words, symbol in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT), (THREATS, THREAT))
            for word in words
        }
        self.heads = {t[:HEAD] for t in (*self.whole, *self.beginnings, *THREATS)}

    def insult(self, word: str) -> float:
        """The largest weight of the terms that the word matches, or 0."""
        return max([self.whole.get(word, 0.0), *[self.beginnings.get(word[:n], 0.0) for n in self.lengths]])

    def clauses(self, text: str) -> Iterator[tuple[float, float]]:
        """The weight of insults and of threats in each clause that has any; ``text`` is in lower case."""
        step = GRAMMAR.step
        for clause in _CLAUSE_END.split(text):
            state, insults, threats = 0, 0.0, 0.0
            for word in _WORD.findall(clause):
                weight = self.insult(word)
                symbol = INSULT if weight else self.symbols.get(word, WORD)
                state, factor = step[state][symbol]
                insults += factor * weight
                threats += factor * (symbol == THREAT)
            if insults or threats:
                yield insults, threats

    def features(self, text: str) -> list[float]:
        """Constant, logarithms of the insults' and the threats' weight, and of the insults' per 100 words."""
        text = text.lower()
        if self.heads.isdisjoint(_HEADS.findall(text)):
            return [1.0, 0.0, 0.0, 0.0]
        found = list(self.clauses(text))
        insults, threats = sum(i for i, _ in found), sum(t for _, t in found)
        return [1.0, log1p(insults), log1p(threats), log1p(100 * insults / max(len(_WORD.findall(text)), 1))]


def taught_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_TAUGHT) -> DataFrame:
    """doc_id, toxic and text of labelled documents that aren't held out: all, or ``limit`` by hash."""
    told = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = told.where(~held_out()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", whole_text().alias("text"))
    return stored(texts.join(F.broadcast(chosen), "doc_id"), "toxicity-lessons")


def held_out():
    """Documents whose labels teach nothing, so that scores can be judged on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _beginnings(word) -> list:
    """The beginnings of a word column that may tell, marked by ``*``."""
    return [F.concat(F.substring(word, 1, n), F.lit("*")) for n in range(HEAD, HEAD + 4)]


def learn_terms(taught: DataFrame, min_surprise: float = 6.0, min_ratio: float = 6.0, min_contexts: int = 4) -> dict[str, float]:
    """Words and word beginnings that tell toxic documents, with their weights; at most ``MAX_TERMS``.

    A term's toxic documents must lie ``min_surprise`` standard deviations above what the
    share of toxic documents lets expect. It must follow several different words, which
    keeps out the other words of a toxic text that was copied many times. Its weight is
    the logarithm of how much likelier a toxic document is to have it.
    """
    n_docs, n_toxic = taught.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    share = n_toxic / n_docs
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    worded = taught.select("doc_id", "toxic", words.alias("words"))
    long_words = F.filter(F.array_distinct("words"), lambda w: F.length(w) >= HEAD)
    terms = F.array_distinct(F.flatten(F.transform(long_words, lambda w: F.array(w, *_beginnings(w)))))
    expected = F.col("docs") * share
    clean = F.col("docs") - F.col("toxic_docs") + 0.5
    telling = (
        worded.select("toxic", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic_docs"), F.count(F.lit(1)).alias("docs"))
        .withColumn("ratio", F.col("toxic_docs") / n_toxic / (clean / (n_docs - n_toxic)))
        .where((F.col("toxic_docs") - expected >= min_surprise * F.sqrt(expected * (1 - share))) & (F.col("ratio") >= min_ratio))
        .orderBy(F.desc("toxic_docs"), "term")
        .limit(10 * MAX_TERMS)
    )
    pairs = F.arrays_zip("words", F.concat(F.array(F.lit("")), "words").alias("before"))
    told = worded.where("toxic = 1").select(F.explode(pairs).alias("pair")).where("pair.words is not null")
    found = (
        told.select(F.xxhash64("pair.before").alias("before"), F.explode(F.array("pair.words", *_beginnings("pair.words"))).alias("term"))
        .join(F.broadcast(telling), "term")
        .groupBy("term", "toxic_docs", "ratio")
        .agg(F.approx_count_distinct("before").alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
        .orderBy(F.desc("toxic_docs"), "term")
        .limit(MAX_TERMS)
    )
    return {row["term"]: min(log(row["ratio"]), 6.0) for row in found.collect()}


def fit_weights(features: np.ndarray, toxic: np.ndarray, penalty: float = 0.01, steps: int = 30) -> list[float]:
    """Logistic regression by Newton's method with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - p) - penalty * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + penalty * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -3, 3)
    return weights.tolist()


def _with_features(docs: DataFrame, terms: dict[str, float], weights: list[float] | None = None) -> DataFrame:
    """doc_id with the matcher's features, or with their score where weights are given."""

    def task(batches):
        matcher = Matcher(terms)
        for doc_ids, texts in columns(batches, "doc_id", "text"):
            found = [matcher.features(text) for text in texts]
            if weights is not None:
                found = [1 / (1 + exp(-sum(w * x for w, x in zip(weights, own)))) for own in found]
            kind = pa.list_(pa.float64()) if weights is None else pa.float64()
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(found, kind)], ["doc_id", "found"])

    kind = "array<double>" if weights is None else "double"
    return map_batches(docs.select("doc_id", whole_text().alias("text")), task, f"doc_id long, found {kind}")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.3 on).

    Learns from ``labels.toxic`` of documents that aren't held out, at most ``MAX_TAUGHT``.
    Null and empty texts match nothing and get the lowest score. Without labels of both
    kinds every score is 0. One row per input row, whatever its doc_id; other columns are
    ignored.
    """
    taught = taught_documents(docs, labels)
    kinds = {row["toxic"] for row in taught.select("toxic").distinct().collect()}
    if not {0, 1} <= kinds:
        scored = docs.select("doc_id", F.lit(0.0).alias("found"))
    else:
        terms = learn_terms(taught)
        lessons = _with_features(taught.where("toxic = 0"), terms).withColumn("toxic", F.lit(0)).union(
            _with_features(taught.where("toxic = 1"), terms).withColumn("toxic", F.lit(1))
        ).select("toxic", "found").collect()
        weights = fit_weights(np.array([row["found"] for row in lessons]), np.array([row["toxic"] for row in lessons]))
        scored = _with_features(docs, terms, weights)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("found").alias("score"),
        (F.col("found") >= PREDICTED_FROM).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``, learned from ``labels``; see :func:`score_toxicity`."""
    return score_toxicity(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
