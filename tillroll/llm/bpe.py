"""Byte-pair encoding and decoding of document texts.

Texts stream through the transducer of :mod:`tillroll.llm.merges`: tokens are emitted
once stable, ids are decoded by an incremental state machine, and what a word encodes
to is remembered up to a fixed number of words.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.merges import Encoder, Remembered, TextDecoder, tokenizer_file, words, written
from tillroll.llm.storage import columns, documents, map_batches, whole_text

TOKENIZER = "word_bpe_49k.json"


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and ids: each whole text's token ids as the library gives them.

    Strings of special tokens in a text give their ids; none are added. Null and empty
    texts have no ids. One row per input row, whatever its doc_id; other columns are ignored.
    """

    def task(batches):
        encoder = Encoder(tokenizer)
        ids_of = Remembered(lambda word: tuple(encoder.ids(written(word))))
        for doc_ids, texts in columns(batches, "doc_id", "text"):
            ids = [[i for word in words(text) for i in ids_of[word]] for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return map_batches(docs.select("doc_id", whole_text().alias("text")), task, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and text of rows with ``ids``, special tokens included; null ids give an empty text."""

    def task(batches):
        decoder = TextDecoder(tokenizer)
        for doc_ids, ids in columns(batches, "doc_id", "ids"):
            texts = ["".join(map(decoder.feed, own or ())) + decoder.finish() for own in ids]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "text"])

    return map_batches(encoded.select("doc_id", "ids"), task, "doc_id long, text string")


@lru_cache(maxsize=1)
def word_codes(tokenizer: str) -> Remembered:
    """What each word encodes to and decodes as, remembered for all tasks of a Python worker."""
    encoder, decoder = Encoder(tokenizer), TextDecoder(tokenizer)
    if decoder.by_bytes:
        raise ValueError("texts of byte-level tokens don't decode word by word")

    def both_ways(word: str) -> str:
        ids = list(encoder.ids(written(word)))
        decoded = "".join(map(decoder.feed, ids)) + decoder.finish()
        return f"{' '.join(map(str, ids))}\n{decoded}" if ids else ""

    return Remembered(both_ways, limit=600_000)


def coding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of each text's ids and of what they decode to, without storing either.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by blanks) and
    decoded_sha256. ``tokenizer`` must be one whose tokens decode to strings joined by
    blanks. Null texts count as empty: no tokens, and digests of an empty string.
    """

    def task(batches):
        coded = word_codes(tokenizer)
        for doc_ids, texts in columns(batches, "doc_id", "text"):
            rows = []
            for text in texts:
                # ids on the even lines, decoded text on the odd ones
                lines = "\n".join(filter(None, map(coded.__getitem__, words(text)))).split("\n")
                ids, decoded = " ".join(lines[::2]), " ".join(lines[1::2])
                n_tokens = ids.count(" ") + 1 if ids else 0
                rows.append((n_tokens, sha256(ids.encode()).hexdigest(), sha256(decoded.encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), *map(pa.array, zip(*rows))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(docs.select("doc_id", whole_text().alias("text")), task, schema)


def document_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all ``documents`` encoded and decoded; see :func:`coding_digests`."""
    return coding_digests(documents(spark, data_dir), tokenizer_file(TOKENIZER))
