"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

A grouped prefix join: two sets can only be similar if they share a shingle among the
few that come first in a common order, so only those prefixes are joined. Sets with the
same size and prefix form one group, and groups are joined before their members are
compared. Frequent shingles come last in the order, and so seldom lie in a prefix.

Large groups of near copies never become all their pairs: each set is first compared
with a few hubs of its prefix, and then only sets that aren't connected yet are. Of
those, a sketch of fixed size tells most pairs apart without reading their sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.shingles import mixed, run_hashes, text_blocks, word_hashes
from tillroll.llm.storage import documents, map_batches, stored, whole_text

SHINGLE = 5
SIMILARITY_PERCENT = 80
#: Bits of a shingle's hash that number its counter in the frequency table of fixed size.
COUNTER_BITS = 16
#: Members of a prefix shingle's list that later members are compared with first.
HUBS = 4
#: Times that sets outside a list's largest component are compared with further members of it.
HUB_TURNS = 2
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 8


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for _, block in text_blocks(texts):
        words, bounds = word_hashes(block)
        runs = run_hashes(words, SHINGLE)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= SHINGLE:
                yield np.unique(runs[start : end - SHINGLE + 1])
            elif end > start:
                yield run_hashes(words[start:end], end - start) ^ np.uint64(end - start)
            else:
                yield words[:0]


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Shingles of all documents per counter: a table of ``2 ** COUNTER_BITS`` numbers."""

    def task(batches):
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                numbers = [_counters(shingles) for shingles in shingle_sets(batch.column("text").slice(at, 256))]
                counts += np.bincount(np.concatenate(numbers), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    counted = map_batches(docs.select("text"), task, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = np.zeros(1 << COUNTER_BITS, np.int64)
    for counter, n in counted.collect():
        table[counter] = n
    return table


def prefix_length(n: int) -> int:
    """Shingles of a set of ``n`` that every similar set must share one of."""
    return n - -(-SIMILARITY_PERCENT * n // 100) + 1


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether the shingles that fall on each bit are odd in number.

    Bits in which two sketches differ are at most the shingles that only one set has.
    """
    bits = SKETCH_WORDS * 64
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).view(np.int64)


def _prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """doc_id, text_hash, n, set_id (a hash of the whole set, null without words), prefix, sketch."""

    def task(batches):
        for batch in batches:
            sizes, ids, prefixes, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                n = len(shingles)
                sizes.append(n)
                ids.append(_set_id(shingles))
                sketches.append(_sketch(shingles))
                order = np.lexsort((shingles, frequencies[_counters(shingles)]))
                prefixes.append(shingles[order[: prefix_length(n)]] if n else shingles)
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate(prefixes).view(np.int64) if prefixes else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "n", "set_id", "prefix", "sketch"],
            )

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return map_batches(hashed, task, "doc_id long, text_hash long, n long, set_id long, prefix array<long>, sketch array<long>")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, those whose shingle several sets have, with the list's first groups as hubs.

    Holds one batch and the current list's hubs, however long a list is.
    """
    names = ["shingle", "group_id", "n", "several"]
    held = [np.empty(0, np.int64)] * 4  # a list's first row, until a second one shows that it is shared
    current, seen, hubs = None, 0, []
    for batch in batches:
        rows = [np.concatenate([h, batch.column(name).to_numpy()]) for h, name in zip(held, names)]
        held = [h[:0] for h in rows]
        shingle, group = rows[0], rows[1]
        if not len(shingle):
            continue
        starts = np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1]]))
        lengths = np.diff(np.concatenate([starts, [len(shingle)]]))
        before = np.zeros(len(starts), np.int64)
        if current == shingle[0]:
            before[0] = seen
        total = before + lengths
        own_hubs: list = [None] * len(shingle)
        for run in np.flatnonzero((total > HUBS) | (np.arange(len(total)) == len(total) - 1)).tolist():
            first, last = int(starts[run]), int(starts[run] + lengths[run])
            known = hubs if before[run] else []
            known = (known + group[first : first + HUBS].tolist())[:HUBS]
            for row in range(first + max(0, HUBS - int(before[run])), last):
                own_hubs[row] = known
            if run == len(total) - 1:
                hubs = known
        current, seen = int(shingle[-1]), int(total[-1])
        keep = np.repeat(total > 1, lengths) | (rows[3] > 0)
        if not keep[-1]:
            held, current = [r[-1:] for r in rows], None
        at = np.flatnonzero(keep)
        hub_lists = pa.array([own_hubs[i] for i in at.tolist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*[pa.array(r[at]) for r in rows[:3]], hub_lists], [*names[:3], "hubs"])


def similar_pairs(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b: set ids) whose whole sets are similar, compared shingle by shingle."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keys = sets.join(wanted, "set_id").select("row_key")
    texts = docs.withColumn("row_key", _row_key()).join(keys, "row_key", "left_semi").select("text")

    def whole_sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_id, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                ["set_id", "shingles"],
            )

    whole = stored(map_batches(texts, whole_sets, "set_id long, shingles binary"), "shingle-sets")
    both = pairs.join(whole.toDF("a", "of_a"), "a").join(whole.toDF("b", "of_b"), "b")

    def compared(batches):
        for batch in batches:
            similar = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return stored(map_batches(both, compared, "a long, b long"), "similar-pairs")


def _row_key():
    return F.xxhash64("doc_id")


def _set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of the whole set; none for an empty one."""
    n = len(shingles)
    return int(mixed(shingles + np.uint64(n)).sum().astype(np.int64)) if n else None


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Groups with the hubs that they share much of their prefix with."""
    pairs = shared.where("hubs is not null").select(F.col("group_id").alias("a"), "n", "shingles", F.explode("hubs").alias("b"))
    return pairs.groupBy("a", "b", "n").agg(F.sum("shingles").alias("common")).where("16 * common >= n").select("a", "b")


def _unsettled(shared: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Lists of prefix shingles whose sets lie in several components, with their largest one.

    Shingles that the same sets have, as those of a common passage, make one list.
    shingle (one of the list's), shingles (their number), set_id, n, label (the set's
    component), leader, size (of the leader in the list).
    """
    owned = shared.select("shingle", "group_id", "n").join(members, "group_id", "left")
    owned = owned.select("shingle", "n", F.coalesce("set_id", "group_id").alias("set_id"))
    labelled = owned.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = stored(labelled.withColumn("label", F.coalesce("component", "set_id")).drop("component"), "labelled")
    lists = (
        labelled.groupBy("shingle", "label")
        .agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("sets"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("size", "label")).alias("most"),
            F.count(F.lit(1)).alias("labels"),
            F.sum("size").alias("length"),
            F.bit_xor("sets").alias("sets"),
        )
        .where("labels > 1")
        .groupBy("sets", "length", "most")
        .agg(F.min("shingle").alias("shingle"), F.count(F.lit(1)).alias("shingles"))
        .select("shingle", "shingles", F.col("most.label").alias("leader"), F.col("most.size").alias("size"))
        .hint("rebalance")
    )
    return stored(labelled.join(lists, "shingle"), "unsettled")


def _further_hub_pairs(unsettled: DataFrame, turn: int) -> DataFrame:
    """Sets outside a long list's largest component, with some of its members, others in each turn.

    Which members depends on their hashes alone, so lists of the same sets choose alike.
    """
    long_lists = unsettled.where(F.col("size") > 2 * HUBS)
    ordered = [F.struct(F.xxhash64("set_id", F.lit(turn * HUBS + i)), "set_id") for i in range(HUBS)]
    least = [F.min(o)["set_id"] for o in ordered]
    hubs = long_lists.where("label = leader").groupBy("shingle").agg(F.array_distinct(F.array(*least)).alias("hubs"))
    strays = long_lists.where("label != leader").select("shingle", "shingles", "n", F.col("set_id").alias("group_id"))
    return _hub_pairs(strays.join(hubs.hint("rebalance"), "shingle"))


def _open_pairs(unsettled: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs of sets in different components that can be similar by their sketches and prefixes.

    In each list the sets outside its largest component are joined with the others, so
    what is joined shrinks with what is already connected. Similar sets differ in few
    shingles, and so in no more bits of their sketches.
    """
    sketched = stored(unsettled.join(sketches, "set_id"), "sketched")
    a, b = sketched.where("label != leader").alias("a"), sketched.alias("b")
    unequal_bits = " + ".join(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SKETCH_WORDS))
    alike = F.expr(
        "a.shingle = b.shingle and a.label != b.label and (b.label = b.leader or a.set_id < b.set_id)"
        f" and 100 * least(a.n, b.n) >= {SIMILARITY_PERCENT} * greatest(a.n, b.n)"
        f" and {100 + SIMILARITY_PERCENT} * ({unequal_bits}) <= {100 - SIMILARITY_PERCENT} * (a.n + b.n)"
    )
    ends = [F.struct(F.col(f"{side}.set_id").alias("id"), F.col(f"{side}.n").alias("n")) for side in "ab"]
    pairs = a.join(b, alike).select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"), "a.shingles")
    counted = pairs.groupBy("a", "b").agg(F.sum("shingles").alias("common"))
    # what follows the prefix of one of the two is all that they can share beyond it
    rest = [F.expr(f"ceil({SIMILARITY_PERCENT} * {side}.n / 100) - 1") for side in "ab"]
    possible = (100 + SIMILARITY_PERCENT) * (F.col("common") + F.greatest(*rest))
    return counted.where(possible >= SIMILARITY_PERCENT * (F.col("a.n") + F.col("b.n"))).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Words are runs of characters other than blanks, tabs and line breaks, with A-Z read as
    a-z. A document's set holds its distinct runs of five words, or all its words as one
    where it has fewer. Documents link when their sets' Jaccard similarity is 0.8 or more;
    component_id is the smallest doc_id that links lead to. Null and empty texts link with
    nothing and keep their own id. Null ids count as larger than any other. One row per
    input row; other columns are ignored.
    """
    return _labelled_rows(docs).drop("text_hash")


def _labelled_rows(docs: DataFrame) -> DataFrame:
    """:func:`near_duplicates` with text_hash, which tells rows apart that share an id."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    prefixes = _prefixes(texts, shingle_frequencies(texts)).withColumn("prefix_key", F.xxhash64("prefix"))
    found = stored(prefixes, "prefixes")
    worded = found.where("set_id is not null")
    sets = stored(
        worded.groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"),
            F.min(_row_key()).alias("row_key"),
            F.min("n").alias("n"),
            F.min("prefix_key").alias("prefix_key"),
        ),
        "sets",
    )
    groups = worded.groupBy("n", "prefix_key").agg(
        F.min("set_id").alias("group_id"),
        (F.min("set_id") != F.max("set_id")).cast("long").alias("several"),
        F.first("prefix").alias("prefix"),
    )
    postings = groups.select(F.explode("prefix").alias("shingle"), "group_id", "n", "several")
    postings = postings.repartition("shingle").sortWithinPartitions("shingle", "group_id")
    shared = stored(map_batches(postings, _shared, "shingle long, group_id long, n long, hubs array<long>"), "shared-shingles")

    same_prefix = sets.groupBy("n", "prefix_key").agg(F.min("set_id").alias("group_id"), F.count(F.lit(1)).alias("size"))
    members = stored(sets.join(same_prefix.where("size > 1"), ["n", "prefix_key"]).select("group_id", "set_id"), "members")
    in_groups = members.where("group_id != set_id").select(F.col("set_id").alias("a"), F.col("group_id").alias("b"))
    links = similar_pairs(texts, sets, stored(_hub_pairs(shared.withColumn("shingles", F.lit(1))).union(in_groups), "hub-pairs"))
    unsettled = _unsettled(shared, members, components(links))
    for turn in range(HUB_TURNS):
        links = links.union(similar_pairs(texts, sets, stored(_further_hub_pairs(unsettled, turn), "hub-pairs")))
        unsettled = _unsettled(shared, members, components(links))
    sketches = worded.groupBy("set_id").agg(F.first("sketch").alias("sketch"))
    open_pairs = stored(_open_pairs(unsettled, sketches), "open-pairs")
    labels = components(links.union(similar_pairs(texts, sets, open_pairs)))

    labelled = sets.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("label")
    )
    least = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")).hint("rebalance")
    of_sets = stored(labelled.join(least, "label").select("set_id", "component_id"), "components")
    return found.select("doc_id", "text_hash", "n", "set_id").join(of_sets, "set_id", "left").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its component, unchanged.

    Rows without an id stay, and so do all rows of a component that repeat the id that
    stays. Other texts with the id of one that goes are judged by their own component.
    """
    gone = _labelled_rows(docs).where("doc_id != component_id").select("doc_id", "text_hash").distinct()
    same = (docs["doc_id"] == gone["doc_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == gone["text_hash"])
    return docs.join(gone, same, "left_anti")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all ``documents``; see :func:`near_duplicates`."""
    return near_duplicates(documents(spark, data_dir))
