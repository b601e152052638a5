"""Conversations without quoted text, ordered by reply.

Messages of mail and forum threads repeat what they answer behind ``>`` marks. The
marks' nesting is parsed, each quoted line is normalised, hashed and linked to the
latest earlier message that wrote it, and a message replies to the one that most of
its outermost known quotation comes from.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored, whole_text

QUOTE_MARKS = r"^((?:[ \t]*>)*)"


def quote_level(line: Column) -> Column:
    """How many quotation marks open a line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 1), "[^>]", ""))


def normalised(line: Column) -> Column:
    """A line without its quotation marks, in lower case, with single blanks."""
    bare = F.regexp_replace(line, QUOTE_MARKS, "")
    return F.trim(F.regexp_replace(F.lower(bare), r"\s+", " "))


def _lines(messages: DataFrame) -> DataFrame:
    """The distinct lines of each message with a word: conv_id, turn, level, line_hash, n_chars."""
    line = F.explode(F.split(whole_text(), "\n")).alias("line")
    own = messages.where("turn is not null").select("conv_id", "turn", line)
    return (
        own.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("bare"))
        .where("bare != ''")
        .select("conv_id", "turn", "level", F.xxhash64("bare").alias("line_hash"), F.length("bare").alias("n_chars"))
        .distinct()
    )


def reply_links(messages: DataFrame) -> DataFrame:
    """conv_id, turn, reply_to: the message that most of a turn's outermost known quotation comes from.

    A quoted line belongs to the latest earlier turn of the conversation that wrote it
    itself. Deeper quotations count only where no line of a shallower one is known. Ties go
    to the later turn. Turns that quote nothing known have no row.
    """
    lines = _lines(messages)
    # One pass in turn order finds each quoted line's source, so a line that every
    # turn repeats costs one row per turn and never a row per pair of turns.
    earlier = (
        Window.partitionBy("conv_id", "line_hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    )
    source = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    linked = lines.withColumn("source", source).where("level > 0 and source is not null")
    shares = linked.groupBy("conv_id", "turn", "level", "source").agg(F.sum("n_chars").alias("quoted"))
    best = F.max(F.struct(-F.col("level"), "quoted", "source"))
    return shares.groupBy("conv_id", "turn").agg(best["source"].alias("reply_to"))


def threads(links: DataFrame) -> DataFrame:
    """conv_id, turn, reply_to, thread (the first turn of its chain of replies), level (steps from it).

    Each round doubles the length of the chains that are followed, so a chain of n
    replies takes about log2(n) rounds.
    """
    links = stored(links, "reply-links")
    level = F.lit(1).cast("long").alias("level")
    known = links.select("conv_id", "turn", F.col("reply_to").alias("thread"), level, F.lit(False).alias("done"))
    while True:
        further = known.select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("level").alias("more"), F.col("done").alias("last")
        ).hint("rebalance")
        # chains that have reached their first turn leave the rounds
        moved = known.where("not done").join(further, ["conv_id", "thread"], "left").select(
            "conv_id",
            "turn",
            F.coalesce("next", "thread").alias("thread"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"),
            F.coalesce("last", F.lit(True)).alias("done"),
        )
        known = stored(known.where("done").union(moved.select(known.columns)), "reply-threads")
        if known.where("not done").isEmpty():
            return links.join(known.drop("done"), ["conv_id", "turn"])


def without_quotes(text: Column) -> Column:
    """The text's own lines: those that open with no quotation mark."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0), "\n")


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotations, ordered by conversation, thread and turn.

    ``messages`` has conv_id, turn (integers), role and text. Returns conv_id, thread,
    turn, level, reply_to, role, text, one row per input row. A reply always follows what
    it answers. A message that answers nothing known opens a thread of its own with level
    0. Null texts count as empty; rows without conv_id or turn, and their quotations, are
    linked with nothing; rows that repeat conv_id and turn count as one message when
    linking and all stay. Other columns are ignored.
    """
    found = threads(reply_links(messages.where("conv_id is not null")))
    own = messages.select("conv_id", "turn", "role", without_quotes(whole_text()).alias("text"))
    return (
        own.join(found, ["conv_id", "turn"], "left")
        .select(
            "conv_id",
            F.coalesce("thread", "turn").alias("thread"),
            "turn",
            F.coalesce("level", F.lit(0)).alias("level"),
            "reply_to",
            "role",
            "text",
        )
        .orderBy("conv_id", "thread", "turn")
    )
