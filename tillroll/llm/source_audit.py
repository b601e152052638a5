"""How the vocabulary of a language's sources differs: source against source, and by term.

Texts repeat the same few chunks between blanks. Chunks are counted per document as texts are
read, each distinct chunk of the whole corpus is split into terms once, and the terms are joined
back to the counts. What moves between tasks grows with the vocabulary, not with the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import columns, documents, map_batches, stored

#: Documents of a language that a term must occur in.
MIN_DOCS = 30
#: Terms listed per source.
TOP_TERMS = 50
#: Chunks that a task counts before it hands its counts on.
HELD_CHUNKS = 500_000
#: Bytes of a text that are split at a time.
BLOCK_BYTES = 1 << 20

#: Terms are runs of letters a-z and characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_blank = re.compile(rb"\s")


def _chunks(text: bytes) -> Iterator[list[bytes]]:
    """The runs between ASCII blanks, some at a time."""
    at = 0
    while at < len(text):
        end = _blank.search(text, at + BLOCK_BYTES)
        end = end.start() if end else len(text)
        yield text[at:end].split()
        at = end


#: What moves between tasks: 64-bit numbers of sources with occurrences, and of documents, packed.
_COUNTS = "lang string, {} string, uses binary, doc_rows binary"


def _packed(numbers: list[int], ends: list[int]) -> pa.Array:
    """Runs of 64-bit numbers as one binary value each; ``ends`` has one more entry than runs."""
    offsets = np.array(ends, np.int32) * 8
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.array(numbers, np.int64))])


def _by_source(uses: bytes) -> np.ndarray:
    """Source ids with their occurrences, added up; one row per source."""
    pairs = np.frombuffer(uses, np.int64).reshape(-1, 2)
    pairs = pairs[pairs[:, 0].argsort()]
    first = np.append(0, np.flatnonzero(pairs[1:, 0] != pairs[:-1, 0]) + 1)
    return np.stack([pairs[first, 0], np.add.reduceat(pairs[:, 1], first)], 1)


def _groups(batches: Iterator[pa.RecordBatch], name: str, min_docs: int) -> Iterator[tuple[str, str, bytes, bytes]]:
    """Sorted rows with the same ``name`` and lang as one: both, their uses, and their documents or ``min_docs`` of them.

    However many rows a group has, few of their values are held.
    """

    def shortened() -> tuple[bytes, bytes]:
        if len(uses) == 1:
            return uses[0], doc_rows[0]
        own, rows = b"".join(uses), max(doc_rows, key=len)
        if len(rows) < 8 * min_docs:
            # no part has enough documents, and parts may have the same ones
            rows = b"".join(doc_rows)
            if len(rows) >= 8 * min_docs:
                rows = np.unique(np.frombuffer(rows, np.int64))[:min_docs].tobytes()
        return own if len(own) <= 64 else _by_source(own).tobytes(), rows

    last, uses, doc_rows = None, [], []
    for rows in columns(batches, name, "lang", "uses", "doc_rows"):
        for value, lang, own_uses, own_rows in zip(*rows):
            if (value, lang) != last:
                if last is not None:
                    yield *last, *shortened()
                last, uses, doc_rows = (value, lang), [], []
            uses.append(own_uses)
            doc_rows.append(own_rows)
            if len(uses) > 1000:
                uses, doc_rows = ([part] for part in shortened())
    if last is not None:
        yield *last, *shortened()


def chunk_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Occurrences of each chunk per lang and source, with the documents that have it.

    ``docs`` has lang, source_id and text, without nulls. A chunk has a row for each lang and
    each group of documents that a task counted together: ``uses`` has source ids and
    occurrences in turn; ``doc_rows`` numbers the documents, all of them where they are fewer
    than ``min_docs``, else as many as that.
    """

    def task(batches):
        # a chunk's source, occurrences and document; where it has several, these by source and a list
        counts: dict[str, dict[bytes, tuple | list]] = {}
        held, row = 0, TaskContext.get().partitionId() << 33
        for group in columns(batches, "lang", "source_id", "text"):
            for lang, source, text in zip(*group):
                row += 1
                found = Counter()
                for chunks in _chunks(text):
                    found.update(chunks)
                own = counts.setdefault(lang, {})
                held -= len(own)
                for chunk, n in found.items():
                    known = own.get(chunk)
                    if known is None:
                        own[chunk] = source, n, row
                        continue
                    if type(known) is tuple:
                        known = own[chunk] = [{known[0]: known[1]}, [known[2]]]
                    uses, rows = known
                    uses[source] = uses.get(source, 0) + n
                    if len(rows) < min_docs:
                        rows.append(row)
                held += len(own)
                if held > HELD_CHUNKS:
                    yield from tables(counts)
                    counts, held = {}, 0
        yield from tables(counts)

    def tables(counts):
        for lang, own in counts.items():
            uses, rows, use_ends, row_ends = [], [], [0], [0]
            for known in own.values():
                if type(known) is tuple:
                    uses += known[:2]
                    rows.append(known[2])
                else:
                    for use in known[0].items():
                        uses += use
                    rows += known[1]
                use_ends.append(len(uses))
                row_ends.append(len(rows))
            found = [pa.array([lang] * len(own), pa.string()), pa.array(own, pa.string()), _packed(uses, use_ends), _packed(rows, row_ends)]
            yield pa.RecordBatch.from_arrays(found, ["lang", "chunk", "uses", "doc_rows"])

    texts = docs.select("lang", "source_id", F.col("text").cast("binary").alias("text"))
    return map_batches(texts, task, _COUNTS.format("chunk"))


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """lang, term, source_id and n (occurrences) of the terms that ``min_docs`` documents of the lang have.

    Two shuffles: counts meet by chunk, where each distinct chunk is split into terms once,
    and then by term. Both were added up by task before, so a very frequent chunk or term
    has a row or two for each task.
    """
    find_terms = re.compile(TERM).findall

    def split(batches):
        chunk, terms, rows = None, [], []
        for value, lang, uses, doc_rows in _groups(batches, "chunk", min_docs):
            if value != chunk:
                chunk, terms = value, find_terms(value.encode().lower().decode())
            rows += [(lang, term, uses, doc_rows) for term in terms]
            if len(rows) > 10_000:
                yield batch(rows, ["lang", "term", "uses", "doc_rows"])
                rows = []
        if rows:
            yield batch(rows, ["lang", "term", "uses", "doc_rows"])

    def kept(batches):
        rows = []
        for term, lang, uses, doc_rows in _groups(batches, "term", min_docs):
            if len(doc_rows) >= 8 * min_docs and len(np.unique(np.frombuffer(doc_rows, np.int64))) >= min_docs:
                rows += [(lang, term, source, n) for source, n in _by_source(uses).tolist()]
            if len(rows) > 10_000:
                yield batch(rows, ["lang", "term", "source_id", "n"])
                rows = []
        if rows:
            yield batch(rows, ["lang", "term", "source_id", "n"])

    def batch(rows, names):
        return pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*rows)], names)

    chunks = chunk_counts(docs, min_docs).repartition("chunk").sortWithinPartitions("chunk", "lang")
    terms = map_batches(chunks, split, _COUNTS.format("term")).repartition("term").sortWithinPartitions("term", "lang")
    return map_batches(terms, kept, "lang string, term string, source_id long, n long")


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share in billionths, exact; never 0."""
    wide = "decimal(20, 0)"
    parts = (n + 5).cast(wide) * F.lit(10**9).cast("decimal(10, 0)")
    return F.lit(1) + F.call_function("div", parts, (total + 5 * n_terms).cast(wide))


def _pair_distances(shares: DataFrame) -> DataFrame:
    """lang, a, b and value: summed differences of the shares of each two sources, by their places."""

    def task(batches):
        sums: dict[str, np.ndarray] = {}
        for langs, rows in columns(batches, "lang", "shares"):
            for lang in set(langs):
                own = np.array([row for name, row in zip(langs, rows) if name == lang], np.int64)
                total = sums.setdefault(lang, np.zeros((own.shape[1],) * 2, np.int64))
                for place, one in enumerate(own.T):
                    total[place] += np.abs(own - one[:, None]).sum(0)
        for lang, total in sums.items():
            for place, row in enumerate(total):
                n = len(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n), pa.array([place] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(row)],
                    ["lang", "a", "b", "value"],
                )

    partial = map_batches(shares.select("lang", "shares"), task, "lang string, a int, b int, value long")
    return partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark a source.

    ``docs`` has lang, source and text. A term counts where ``min_docs`` documents of its
    lang have it. A source's share of a term is smoothed by 5 occurrences and given in
    billionths. Returns lang, source, part, item, value and rank: for part ``pair`` each
    other source of the lang with the summed differences of all shares, for part ``term``
    the ``top`` terms whose share exceeds that in the whole lang, with the excess.

    Nulls read as empty strings, repeated rows are documents of their own, and other
    columns are ignored. Sources without any term have pairs but no terms; a lang with one
    source has no pairs; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    source_id = F.xxhash64("lang", "source").alias("source_id")
    groups = stored(docs.select("lang", "source", source_id).distinct(), "sources")
    if not groups.groupBy("source_id").count().where("count > 1").isEmpty():
        raise ValueError("one number stands for different sources")
    counts = stored(term_counts(docs.select("lang", source_id, "text"), min_docs), "term-counts")
    totals = counts.groupBy("source_id").agg(F.sum("n").alias("total"))
    langs = (
        groups.join(totals, "source_id", "left")
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("source", "source_id", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
        .join(counts.groupBy("lang").agg(F.countDistinct("term").alias("n_terms"), F.sum("n").alias("lang_total")), "lang", "left")
    )
    langs = stored(langs, "source-totals")
    own = F.map_from_entries(F.collect_list(F.struct("source_id", "n")))
    terms = counts.groupBy("lang", "term").agg(own.alias("own"), F.sum("n").alias("n")).join(langs, "lang")
    terms = stored(
        terms.select(
            "lang",
            "term",
            "sources",
            F.transform(
                "sources", lambda s: F.coalesce(F.element_at("own", s["source_id"]), F.lit(0)).alias("n")
            ).alias("counts"),
            F.transform(
                "sources",
                lambda s: _share(F.coalesce(F.element_at("own", s["source_id"]), F.lit(0)), s["total"], F.col("n_terms")),
            ).alias("shares"),
            _share(F.col("n"), F.col("lang_total"), F.col("n_terms")).alias("lang_share"),
        ),
        "term-shares",
    )
    places = langs.select("lang", F.posexplode("sources.source").alias("a", "source"))
    pairs = (
        places.join(places.select("lang", F.col("a").alias("b"), F.col("source").alias("item")), "lang")
        .where("a != b")
        .join(_pair_distances(terms), ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    each = F.explode(F.arrays_zip(F.col("sources.source").alias("source"), "counts", "shares")).alias("own")
    marking = (
        terms.select("lang", "term", "lang_share", each)
        .where((F.col("own.counts") > 0) & (F.col("own.shares") > F.col("lang_share")))
        .select(
            "lang", "own.source", F.lit("term").alias("part"), F.col("term").alias("item"),
            (F.col("own.shares") - F.col("lang_share")).alias("value"),
        )
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(marking.select("*", rank).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all ``documents``; see :func:`source_divergence`."""
    return source_divergence(documents(spark, data_dir))
