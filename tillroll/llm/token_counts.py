"""Token counts of whole texts without encoding most of their words.

Which vocabulary strings encode alone as one token is proved once per process. A
pre-token among them counts one; only the others are merged.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.merges import Encoder, Remembered, tokenizer_file, words, written
from tillroll.llm.storage import columns, documents, map_batches, whole_text

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512


@lru_cache(maxsize=2)
def single_tokens(tokenizer: str) -> frozenset[str]:
    """The vocabulary's strings that, as a pre-token, the merges join to exactly one token."""
    encoder = Encoder(tokenizer)
    merge_list, end = encoder.merge_list, encoder.merge_list.word_end
    strings = (s.removesuffix(end) if end else s for s in encoder.vocabulary if s not in encoder.special and s.endswith(end))
    return frozenset(s for s in strings if s and len(list(merge_list.tokens(s))) == 1)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens) per row.

    Counts are those of the ``tokenizers`` library without added special tokens; strings
    of special tokens in a text count one. Null texts count as empty: no bytes, no tokens.
    One row per input row, whatever its doc_id; other columns are ignored.
    """

    def task(batches):
        encoder, whole = Encoder(tokenizer), single_tokens(tokenizer)

        def count_plain(text: str) -> int:
            pre_tokens = encoder.pre_tokens(text) if text else []
            return sum(1 if p in whole else sum(1 for _ in encoder.merge_list.tokens(p)) for p in pre_tokens)

        def count(word: str) -> int:
            parts = encoder.split_special.split(written(word))
            return len(parts) - 1 + sum(map(count_plain, parts))

        count_of = Remembered(count, limit=1_000_000)
        for doc_ids, texts in columns(batches, "doc_id", "text"):
            n_tokens = [sum(map(count_of.__getitem__, words(text))) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                ],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = map_batches(docs.select("doc_id", whole_text().alias("text")), task, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents``; see :func:`count_tokens`."""
    return count_tokens(documents(spark, data_dir), tokenizer_file(TOKENIZER))
