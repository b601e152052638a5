"""From raw documents to packed training sequences.

Each stage takes what the one before kept, as stored, and returns the same columns;
the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.jaccard_join import without_near_duplicates
from tillroll.llm.line_dedup import without_repeated_lines
from tillroll.llm.merges import tokenizer_file
from tillroll.llm.packing import TOKENIZER, pack
from tillroll.llm.passages import without_repeated_passages
from tillroll.llm.quality_rules import keep_good
from tillroll.llm.storage import documents, stored


def _with_words(docs: DataFrame) -> DataFrame:
    """Documents of which a stage has left at least one word."""
    return docs.where(r"text rlike '[^\\x20\\x09-\\x0D]'")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the base rules and the rules learned from labels accept."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that earlier documents have."""
    return _with_words(without_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that earlier documents have, edited ones too."""
    return _with_words(without_repeated_passages(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return pack(docs, tokenizer_file(TOKENIZER), with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("passage_dedup", passage_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each but the last returns."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
