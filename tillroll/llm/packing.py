"""Packing of tokenised documents into training sequences of several lengths.

Documents are routed to the shortest context size that holds them, long ones are cut
into full windows, each tier is packed by best fit, gaps in long windows take documents
of shorter tiers, and sequences are dealt to step groups of equal token counts. A task
packs what it reads, so no token is shuffled; it holds a bounded pool of documents.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.merges import BYTE_LEVEL_SPLIT, Encoder, byte_of_symbol, tokenizer_file, words, written
from tillroll.llm.storage import columns, documents, map_batches, whole_text

TOKENIZER = "byte_bpe_50k.json"
#: Context sizes, powers of two: a full sequence of any of them needs no padding.
CONTEXTS = (256, 512, 1024)
#: Tokens of one step group.
STEP_TOKENS = 64 * 1024
#: Documents, or ends of long ones, that a task gathers before it packs them.
POOL = 4096

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, context int, step_group long, ids binary"
)


@lru_cache(maxsize=2)
def fast_encoder(tokenizer: str) -> tiktoken.Encoding:
    """The same byte-level vocabulary in the ``tiktoken`` library, whose ranks are the ids."""
    encoder = Encoder(tokenizer)
    codes = byte_of_symbol()
    ids = [encoder.vocabulary[left + right] for left, right in encoder.merge_list.ranks]
    if ids != sorted(ids):
        raise ValueError("token ids don't follow the merges' order")
    ranks = {bytes(codes[c] for c in s): i for s, i in encoder.vocabulary.items() if s not in encoder.special}
    return tiktoken.Encoding("packing", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


class TextIds:
    """Whole texts to ids as little-endian 32-bit integers; remembers words up to a fixed number."""

    def __init__(self, tokenizer: str, limit: int = 1_000_000) -> None:
        self.encoder, self.fast = Encoder(tokenizer), fast_encoder(tokenizer)
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def _word(self, word: str) -> bytes:
        text = written(word)
        if self.encoder.is_common(text) and not self.encoder.split_special.search(text):
            return array("I", self.fast.encode_ordinary(text)).tobytes()
        return array("I", self.encoder.ids(text)).tobytes()

    def __call__(self, text: str) -> bytes:
        parts = words(text)
        known = self.known
        try:
            return b"".join([known[word] for word in parts])
        except KeyError:
            if len(known) > self.limit:
                known.clear()
            for word in parts:
                if word not in known:
                    known[word] = self._word(word)
            return b"".join([known[word] for word in parts])


@lru_cache(maxsize=1)
def text_ids_of(tokenizer: str) -> TextIds:
    """The encoder that all tasks of a Python worker share, with the words it remembers."""
    return TextIds(tokenizer)


class Packer:
    """Packs documents of one task; yields (document, start, length, sequence, offset, context, group)."""

    def __init__(self, first_id: int, contexts=CONTEXTS, step_tokens: int = STEP_TOKENS) -> None:
        self.contexts = sorted(contexts)
        self.next_id = self.next_group = first_id
        self.step_tokens = step_tokens
        self.groups: dict[int, list[int]] = {}
        #: Waiting parts as (length, document, start), shortest first.
        self.waiting: list[tuple[int, int, int]] = []

    def _sequence(self, parts: list[tuple[int, int, int]], context: int) -> Iterator[tuple]:
        """Put parts into one sequence; sequences of one length fill their step groups in turn."""
        group = self.groups.get(context)
        if group is None or group[1] >= self.step_tokens:
            group = self.groups[context] = [self.next_group, 0]
            self.next_group += 1
        group[1] += context
        offset = 0
        for length, document, start in parts:
            yield document, start, length, self.next_id, offset, context, group[0]
            offset += length
        self.next_id += 1

    def add(self, document: int, n_tokens: int) -> Iterator[tuple]:
        """Cut full windows of the largest context off; the rest waits."""
        largest = self.contexts[-1]
        full = n_tokens - n_tokens % largest
        for start in range(0, full, largest):
            yield from self._sequence([(largest, document, start)], largest)
        if n_tokens > full:
            insort(self.waiting, (n_tokens - full, document, full))

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Pack what waits, longest tier first; unless ``last``, an unfilled window's parts wait on."""
        while self.waiting:
            part = self.waiting.pop()
            context = next(c for c in self.contexts if c >= part[0])
            parts, gap = [part], context - part[0]
            while gap and self.waiting:
                fits = bisect_right(self.waiting, (gap, float("inf"), 0))
                # the longest that fits, or else the head of the shortest
                length, document, start = self.waiting.pop(max(fits - 1, 0))
                if length > gap:
                    insort(self.waiting, (length - gap, document, start + gap))
                    length = gap
                parts.append((length, document, start))
                gap -= length
            if not gap:
                yield from self._sequence(parts, context)
            elif last:
                yield from self._unpadded(parts)
            else:
                self.waiting = sorted(parts)
                return

    def _unpadded(self, parts: list[tuple[int, int, int]]) -> Iterator[tuple]:
        """Cut a task's last, unfilled window into sequences whose lengths are powers of two."""
        left = sum(length for length, _, _ in parts)
        parts = parts[::-1]
        while left:
            size = room = 1 << (left.bit_length() - 1)
            own = []
            while room:
                length, document, start = parts.pop()
                if length > room:
                    parts.append((length - room, document, start + room))
                    length = room
                own.append((length, document, start))
                room -= length
            yield from self._sequence(own, size)
            left -= size


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, contexts=CONTEXTS, with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences without padding; one row per piece.

    A document is its text's ids and ``end_id``. Returns doc_id, start (its tokens before
    the piece), length, ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens,
    sequence_id, offset (place in the sequence), context (the sequence's length), step_group
    and, on request, ids. Each token lies in exactly one piece, and pieces fill their sequence
    without gaps. A null or empty text is ``end_id`` alone. Rows that repeat a doc_id are
    packed one by one; null ids stay null; other columns are ignored.
    """
    end = array("I", [end_id]).tobytes()

    def task(batches):
        text_ids = text_ids_of(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 40, contexts)
        held: dict[int, list] = {}  # row number: doc_id, ids, tokens not yet packed

        def rows(pieces) -> Iterator[pa.RecordBatch]:
            found = defaultdict(list)
            for row, start, length, sequence, offset, context, group in pieces:
                document = held[row]
                ids = document[1][4 * start : 4 * (start + length)]
                values = (document[0], start, length, crc32(ids), len(document[1]) // 4, sequence, offset, context, group)
                for name, value in zip(names, (*values, ids if with_ids else None)):
                    found[name].append(value)
                document[2] -= length
                if not document[2]:
                    del held[row]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(found[n], t) for n, t in zip(names, kinds)], names)

        row = 0
        for doc_ids, texts in columns(batches, "doc_id", "text"):
            pieces = []
            for doc_id, text in zip(doc_ids, texts):
                ids = text_ids(text) + end
                held[row] = [doc_id, ids, len(ids) // 4]
                pieces.extend(packer.add(row, len(ids) // 4))
                row += 1
            if len(packer.waiting) >= POOL:
                pieces.extend(packer.pack())
            yield from rows(pieces)
        yield from rows(packer.pack(last=True))

    fields = [field.strip().split(" ") for field in PIECES.split(",")]
    names = [name for name, _ in fields]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind] for _, kind in fields]
    packed = map_batches(docs.select("doc_id", whole_text().alias("text")), task, PIECES)
    return packed if with_ids else packed.drop("ids")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into training sequences; see :func:`pack`."""
    return pack(documents(spark, data_dir), tokenizer_file(TOKENIZER))
