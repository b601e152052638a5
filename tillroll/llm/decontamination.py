"""Find and remove benchmark passages in training documents.

A window is ten consecutive normalised words of a benchmark item, or the whole of a shorter
item. Their hashes are broadcast, documents are scanned once without a shuffle, and what the
hashes find is verified against the benchmark's own words. A benchmark too large for one
broadcast is scanned for in parts.
"""

from __future__ import annotations

import re
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.shingles import run_hashes, text_blocks, word_hashes
from tillroll.llm.storage import documents, map_batches, stored

#: Words of a window.
WINDOW = 10
#: Characters of benchmark text in one broadcast.
PART_CHARS = 32_000_000
#: Words of a benchmark segment; neighbours share all but one of a window's words.
SEGMENT = 250

#: Words are runs of digits, letters a-z and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_find_words = re.compile(WORD).finditer

SPANS = "array<struct<first_word: long, last_word: long, start: long, stop: long>>"
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "last_word", "start", "stop")]))


def benchmark_segments(benchmark: DataFrame) -> DataFrame:
    """item_id (as text) and pieces of the items' normalised words; each window lies in one piece of an item."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))
    step = SEGMENT - WINDOW + 1
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)), F.lit(step))
    return (
        benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words.alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("at"))
        .select("item_id", F.array_join(F.slice("words", F.col("at"), SEGMENT), " ").alias("text"))
        .distinct()
    )


class Windows:
    """The windows of some benchmark segments, found by hash and verified by their words."""

    def __init__(self, segments: list[tuple[str, str]]) -> None:
        self.segments = segments
        texts = pa.array([text for _, text in segments], pa.string())
        hashes, places = {}, {}
        for first, block in text_blocks(texts):
            words, bounds = word_hashes(block, separators=_BETWEEN_WORDS)
            lengths = np.diff(bounds)
            for k in np.unique(np.minimum(lengths, WINDOW)).tolist():
                # shorter texts are one window, longer ones have one at each word but the last
                own = lengths >= WINDOW if k == WINDOW else lengths == k
                text_of = np.repeat(np.arange(len(lengths)), np.where(own, lengths - k + 1, 0))
                at = np.arange(len(text_of)) - np.searchsorted(text_of, text_of)
                hashes.setdefault(k, []).append(run_hashes(words, k)[bounds[text_of] + at])
                places.setdefault(k, []).append(np.stack([text_of + first, at], 1))
        self.tables = {}
        for k in hashes:
            found, place = np.concatenate(hashes[k]), np.concatenate(places[k])
            order = np.argsort(found, kind="stable")
            likely = np.zeros(1 << 22, bool)
            likely[found & np.uint64(len(likely) - 1)] = True
            self.tables[k] = found[order], place[order], likely
        self.items_of: dict[tuple[int, int], dict[str, set[str]]] = {}

    def candidates(self, words: np.ndarray, bounds: np.ndarray):
        """Window length, text, word position and hash wherever a window's hash occurs."""
        for k, (known, _, likely) in self.tables.items():
            runs = run_hashes(words, k)
            at = np.flatnonzero(likely[runs & np.uint64(len(likely) - 1)])
            nearest = known[np.minimum(np.searchsorted(known, runs[at]), len(known) - 1)]
            at = at[nearest == runs[at]]
            text = np.searchsorted(bounds, at, "right") - 1
            whole = at + k <= bounds[text + 1]
            at, text = at[whole], text[whole]
            yield from zip([k] * len(at), text.tolist(), (at - bounds[text]).tolist(), runs[at].tolist())

    def items(self, k: int, found: int, window: str) -> set[str]:
        """The items that have a window of these words, none where only the hash is the same."""
        meant = self.items_of.get((k, found))
        if meant is None:
            known, places, _ = self.tables[k]
            meant = self.items_of[k, found] = {}
            key = np.uint64(found)
            for segment, at in places[np.searchsorted(known, key) : np.searchsorted(known, key, "right")].tolist():
                item, text = self.segments[segment]
                meant.setdefault(" ".join(text.split(" ")[at : at + k]), set()).add(item)
        return meant.get(window, set())


_latest: dict[str, Windows] = {}


def _windows(name: str, segments: Broadcast) -> Windows:
    """The index of a broadcast part, built once in each Python worker."""
    if name not in _latest:
        _latest.clear()
        _latest[name] = Windows(segments.value)
    return _latest[name]


def _joined(spans: list[tuple]) -> list[tuple]:
    """Spans in order, overlapping ones as one."""
    joined = []
    for first, last, start, stop in sorted(spans):
        if joined and first < joined[-1][1]:
            before = joined[-1]
            joined[-1] = (before[0], max(last, before[1]), before[2], max(stop, before[3]))
        else:
            joined.append((first, last, start, stop))
    return joined


def find_benchmark(docs: DataFrame, benchmark: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Where benchmark items' windows occur in each document.

    Returns one row per input row: row (all its columns), n_words, n_hit (words inside
    any window), spans (of such words: word numbers and character offsets, ends excluded)
    and items (ids as text, in order). A-Z count as a-z. Null and empty texts have no
    words, and items without words no windows; a null item_id reads as an empty one.
    A benchmark of more than ``part_chars`` characters takes one scan per part.
    """
    spark = docs.sparkSession
    segments = stored(benchmark_segments(benchmark), "benchmark-segments")
    total = segments.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = -(-total // part_chars) or 1
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    found = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for part in range(n_parts):
        rows = segments.where(part_of == part).collect()
        shared = spark.sparkContext.broadcast([tuple(row) for row in rows])
        found = _scan(found if part == 0 else stored(found, "benchmark-hits"), uuid4().hex, shared)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"])
    return found.select("row", "n_words", n_hit.alias("n_hit"), "spans", F.array_sort("items").alias("items"))


def _scan(docs: DataFrame, name: str, segments: Broadcast) -> DataFrame:
    """Add one part's hits to the spans and items found so far."""

    def task(batches):
        windows = _windows(name, segments)
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                words, bounds = word_hashes(texts, separators=_BETWEEN_WORDS)
                rows = batch.slice(first, len(texts))
                hits: dict[int, list] = {}
                for k, text, at, found in windows.candidates(words, bounds):
                    hits.setdefault(text, []).append((k, at, found))
                spans, items = rows.column("spans"), rows.column("items")
                if hits:
                    spans = [[tuple(span.values()) for span in own] for own in spans.to_pylist()]
                    items = items.to_pylist()
                    for text, own in hits.items():
                        new_spans, new_items = verified(windows, texts[text].as_py(), own)
                        spans[text] = _joined(spans[text] + new_spans)
                        items[text] = [*new_items.union(items[text])]
                    spans, items = pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))
                n_words = pa.array(np.diff(bounds))
                yield pa.RecordBatch.from_arrays([rows.column("row"), texts, n_words, spans, items], batch.schema.names)

    def verified(windows: Windows, text: str, hits: list[tuple]) -> tuple[list[tuple], set[str]]:
        text = text.encode().lower().decode()
        words = [m.span() for m in _find_words(text)]
        spans, items = [], set()
        for k, at, found in hits:
            own = windows.items(k, found, " ".join([text[a:b] for a, b in words[at : at + k]]))
            if own:
                items |= own
                spans.append((at, at + k, words[at][0], words[at + k - 1][1]))
        return spans, items

    return map_batches(docs, task, docs.schema)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the passages that the benchmark has, or without the documents that have any.

    Clean rows stay as they are, null texts and repeated rows too; columns stay the same.
    """
    found = find_benchmark(docs, benchmark)
    if whole_documents:
        return found.where("n_hit = 0").select("row.*")
    text = F.col("row.text")
    rest = F.aggregate(
        "spans",
        F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("at")),
        lambda done, s: F.struct(
            F.concat(done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"])).alias("kept"),
            s["stop"].alias("at"),
        ),
        lambda done: F.concat(done["kept"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    cut = F.when(F.col("n_hit") > 0, rest).otherwise(text)
    return found.select(F.col("row").withField("text", cut).alias("row")).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in each of all ``documents``, with the words they cover."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
