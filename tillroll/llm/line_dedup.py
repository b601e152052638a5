"""Removal of lines that earlier documents already have, by winnowing line hashes.

The smallest hash of every window of lines is a fingerprint, so two texts that share a
window's lines share a fingerprint. Each is joined with its first place in the corpus, the
match is extended both ways over equal lines, and the later copy of the run goes. A window
of one line, the default, finds every repeated line.

Lines of a word or two, such as headings, say little alone: they go where they extend a
match, or in pairs, which are fingerprints of their own.

Only DataFrame functions are used. Joins move hashes; texts move once, where lines go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.quality_rules import with_value
from tillroll.llm.storage import documents, stored, whole_text

#: Lines of a window; every repeated run of as many lines has a fingerprint.
WINDOW = 1
#: What a line has at least to be a fingerprint: words, or characters where a script puts no blanks.
ALONE_WORDS = 3
ALONE_CHARS = 20


def _worded_lines(text: Column, min_words: int, min_chars: int) -> Column:
    """Number and hash of each line that isn't blank, and if it may go alone; blanks around a line don't count."""

    def may_go_alone(line: Column) -> Column:
        return (F.length(line) >= min_chars) | (F.size(F.split(line, r"\s+")) >= min_words)

    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line")))
    worded = F.filter(lines, lambda x: x["line"] != "")
    return F.transform(
        worded,
        lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash"), may_go_alone(x["line"]).alias("alone")),
    )


def _fingerprints(lines: Column, window: int) -> Column:
    """The window minima, and pairs of short lines, with the lines around them, nearest first.

    A minimum has the lines up to the ``window``-th other on each side: so far can a repeated
    run go on beyond the first and last fingerprint in it.
    """
    numbered = F.transform(lines, lambda x, i: F.struct(x["hash"].alias("hash"), x["alone"].alias("alone"), i.alias("i")))

    def minima(alone: Column) -> Column:
        last = F.greatest(F.size(alone) - window, F.lit(0))

        def is_least(x: Column, k: Column) -> Column:
            begins = F.sequence(F.least(F.greatest(k - window + 1, F.lit(0)), last), F.least(k, last))
            return F.exists(begins, lambda j: F.array_min(F.slice(alone["hash"], j + 1, window)) == x["hash"])

        def with_context(x: Column, k: Column) -> Column:
            begin = F.when(k >= window, F.get(alone["i"], k - window) + 1).otherwise(0)
            end = F.coalesce(F.get(alone["i"], k + window), F.size(lines))
            fingerprint = F.struct(
                x["hash"].alias("print"),
                F.get(lines["at"], x["i"]).alias("at"),
                F.reverse(F.slice(lines, begin + 1, x["i"] - begin)).alias("before"),
                F.slice(lines, x["i"] + 2, end - x["i"] - 1).alias("after"),
            )
            return fingerprint if window == 1 else F.when(is_least(x, k), fingerprint)

        return F.filter(F.transform(alone, with_context), lambda x: x.isNotNull())

    def pair(x: Column, i: Column) -> Column:
        following = F.get(lines, i + 1)
        both = F.struct(
            F.xxhash64(x["hash"], following["hash"]).alias("print"), x["at"].alias("at"),
            F.slice(lines, 1, 0).alias("before"), F.array(following).alias("after"),
        )
        return F.when(~x["alone"] & ~following["alone"], both)

    pairs = F.filter(F.transform(lines, pair), lambda x: x.isNotNull())
    return F.concat(with_value(F.filter(numbered, lambda x: x["alone"]), minima), pairs)


def _extension(side: str) -> Column:
    """Numbers of the lines on one side of a match that both texts have."""
    own, first = F.col(side), F.col(f"first.{side}")
    equal = F.zip_with(own, first, lambda x, y: F.coalesce(x["hash"] == y["hash"], F.lit(False)))
    differs = F.array_position(equal, False).cast("int")
    return F.when(differs > 0, F.slice(own["at"], 1, F.greatest(differs - 1, F.lit(0)))).otherwise(own["at"])


def repeated_lines(
    docs: DataFrame, window: int = WINDOW, min_words: int = ALONE_WORDS, min_chars: int = ALONE_CHARS
) -> DataFrame:
    """doc_id, text_hash and the sorted numbers (from 0) of the lines that go, where any do.

    The earliest copy of a line stays: the one in the document with the smallest id, and in
    it the first. Lines of fewer than ``min_words`` words and ``min_chars`` characters go only in
    repeated pairs, or beside a longer line whose first place has them too; a ``min_words`` of 0
    treats all lines alike. With a larger ``window``, repeated runs of fewer lines may stay.
    """
    text = whole_text()
    prints = with_value(_worded_lines(text, min_words, min_chars), lambda lines: _fingerprints(lines, window))
    prints = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), prints.alias("prints")).where(F.size("prints") > 0)
    places = stored(prints, "line-prints").select("doc_id", "text_hash", F.inline("prints"))
    place = F.struct("doc_id", "text_hash", "at", "before", "after")
    firsts = places.groupBy("print").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = firsts.where("n > 1").select("print", "first").hint("rebalance")
    is_first = F.struct("doc_id", "text_hash", "at").eqNullSafe(F.struct("first.doc_id", "first.text_hash", "first.at"))
    matches = places.join(firsts, "print").where(~is_first)
    gone = matches.select("doc_id", "text_hash", F.explode(F.concat(F.array("at"), _extension("before"), _extension("after"))).alias("line"))
    return gone.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and all other columns as they are.

    Documents that lose all their lines keep an empty text; those that lose none keep
    theirs unchanged, null included. Rows that repeat both doc_id and text count as one
    document and are treated alike. A null doc_id comes before any other.
    """
    own = F.struct(*docs.columns).alias("row")
    keyed = docs.select(own, F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("hash"))
    gone = repeated_lines(docs)
    joined = keyed.join(gone, keyed["id"].eqNullSafe(gone["doc_id"]) & (keyed["hash"] == gone["text_hash"]), "left")

    def kept(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines"))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(with_value(F.split("row.text", "\n"), kept))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without repeated lines: doc_id and text; see :func:`without_repeated_lines`."""
    return without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
