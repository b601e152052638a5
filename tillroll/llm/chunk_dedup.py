"""Exact deduplication by content-defined chunk recipes.

A text is cut after sentence ends that its own content decides, so equal texts
are cut alike. Each chunk becomes an identifier of fixed size, a text becomes the
ordered list of its identifiers (its recipe), and texts are compared by recipe:
what is shuffled is a few bytes per chunk, never the text.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import documents, stored, whole_text

MIN_CHUNK = 512
MAX_CHUNK = 8192


def chunks(text, min_chars: int = MIN_CHUNK, max_chars: int = MAX_CHUNK):
    """Cut a text column into chunks whose concatenation is the text.

    A chunk ends at the first sentence end or line end after ``min_chars``
    characters, or after ``max_chars`` where none comes. An empty text has no chunks.
    """
    pattern = rf"(?s).{{{min_chars - 1},{max_chars - 1}}}?[.!?\n]|.{{1,{max_chars}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_recipes(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, text_sha256 (hex), recipe and checks.

    ``recipe`` holds the SHA-256 of each chunk in order; ``checks`` an independent
    64-bit hash of each, which :func:`verified_chunks` holds against it.
    """
    cut = docs.select("doc_id", whole_text().alias("text"))
    return cut.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(
            chunks(F.col("text")),
            lambda c: F.struct(F.unhex(F.sha2(c, 256)).alias("id"), F.xxhash64(c).alias("check")),
        ).alias("pieces"),
    ).select(
        "doc_id",
        "text_sha256",
        F.col("pieces.id").alias("recipe"),
        F.col("pieces.check").alias("checks"),
    )


def verified_chunks(recipes: DataFrame) -> DataFrame:
    """The distinct chunks: id, uses, and whether all their copies agree.

    ``verified`` is false where one identifier stands for different chunks.
    Counts and extremes combine before the shuffle, so a chunk that a third of
    the corpus shares costs one row per task.
    """
    piece = F.explode(F.arrays_zip("recipe", "checks"))
    return (
        recipes.select(piece.alias("piece"))
        .groupBy(F.col("piece.recipe").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("uses"),
            (F.min("piece.checks") == F.max("piece.checks")).alias("verified"),
        )
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """Group equal texts and keep the row with the largest ``doc_id`` of each group.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256,
    n_chunks. A null text equals an empty one. A null ``doc_id`` is smaller than any
    other; a group with null ids only has a null ``keep_id`` and keeps its rows. Rows
    that repeat both id and text are all marked as kept, since an id can't tell them
    apart. Other columns are ignored.
    """
    recipes = stored(chunk_recipes(docs), "chunk-recipes")
    if not verified_chunks(recipes).where(~F.col("verified")).isEmpty():
        raise ValueError("one chunk identifier stands for different chunks")
    groups = (
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        # dealt anew, so that the join below may split the rows of a very large group
        .hint("rebalance")
    )
    joined = recipes.join(groups, "recipe", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts of ``documents``; see :func:`deduplicate`."""
    return deduplicate(documents(spark, data_dir))
