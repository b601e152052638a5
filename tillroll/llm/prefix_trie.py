"""The trie of shared conversation openings, for reusing what was computed for a prefix.

A node is a distinct sequence of first turns. Turns become identifiers in positional
columns, and one SQL ROLLUP over those columns aggregates all prefixes together. A
conversation longer than the columns goes on in further rows, each keyed by the node that
the row before it ended in, so any length takes the same few jobs.

A second ROLLUP sums over whole subtrees: each node's own figures are carried by one of
its members, the smallest, and a subtree's total is the sum over the members at its top.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import columns, map_batches, stored

#: Turns in one row of positional columns.
WIDTH = 8
#: Conversation ids are listed in runs of 2^12 before a node's list is hashed.
_RUN_BITS = 12
_NODE = ("node_a", "node_b")


def _path_hash(seed: int, turns: list[Column]) -> Column:
    """Hash of a row's turns up to the first null; hashes of a conversation's rows combine by XOR."""
    return F.xxhash64(F.lit(seed), "block", *turns)


def turn_rows(turns: DataFrame, width: int = WIDTH) -> DataFrame:
    """One row per conversation and ``width`` turns.

    Returns conv_id, block (the row's number), n_turns (of the whole conversation), node_a
    and node_b (the node before the row's first turn), turn identifiers t1, t2 ... and
    their texts' lengths c1, c2 ...
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    identified = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.substring(F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)), 1, 16).alias("id"),
        F.length(text).cast("long").alias("chars"),
    )
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy(F.col("turn").asc_nulls_first(), "id")
    following = [
        F.lead(name, ahead).over(in_order).alias(f"{short}{ahead + 1}")
        for name, short in (("id", "t"), ("chars", "c"))
        for ahead in range(width)
    ]
    number = F.row_number().over(in_order) - 1
    rows = (
        identified.select("conv_id", number.alias("at"), F.count("*").over(conversation).alias("n_turns"), *following)
        .where(F.col("at") % width == 0)
        .withColumn("block", (F.col("at") / width).cast("int"))
    )
    before = conversation.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    path = [F.col(f"t{i}") for i in range(1, width + 1)]
    for seed, name in enumerate(_NODE):
        rows = rows.withColumn(name, F.coalesce(F.bit_xor(_path_hash(seed, path)).over(before), F.lit(0)))
    return rows.drop("at")


def _all_prefixes(rows: DataFrame, width: int, measures: str) -> DataFrame:
    """Aggregate every prefix of every row; ``level`` tells how many of its turns the prefix has."""
    path = ", ".join(f"t{i}" for i in range(1, width + 1))
    levels = rows.sparkSession.sql(
        f"""SELECT node_a, node_b, block, {path}, {width} - bit_count(grouping_id()) AS level,
                   count(*) AS n_convs, min(conv_id) AS conv_id, {measures}
            FROM {{rows}} GROUP BY node_a, node_b, block, ROLLUP({path})""",
        rows=rows,
    )
    # a level beyond a row's last turn repeats a shorter one, and a later row's level 0 is the node before it
    last = F.element_at(F.array(*(f"t{i}" for i in range(1, width + 1))), F.greatest("level", F.lit(1)).cast("int"))
    return levels.where(((F.col("level") == 0) & (F.col("block") == 0)) | ((F.col("level") > 0) & last.isNotNull()))


def _with_member_figures(rows: DataFrame, width: int) -> DataFrame:
    """Let the smallest member of each node carry the node's figures.

    Adds leaf (1 where the conversation stands for a childless node), s1, s2 ... (tokens
    saved at the nodes it stands for from that turn on) and d0, d1 ... (1 where it stands
    for the node after that turn).
    """
    prefixes = _all_prefixes(rows, width, "max(n_turns) AS longest")
    carried = prefixes.groupBy("conv_id", "block").agg(
        F.max(F.when(F.col("longest") == F.col("block") * width + F.col("level"), 1)).alias("ends"),
        *(F.max(F.when(F.col("level") == i, F.col("n_convs"))).alias(f"m{i}") for i in range(1, width + 1)),
    )
    joined = rows.join(carried, ["conv_id", "block"], "left")
    conversation = Window.partitionBy("conv_id")
    later = conversation.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    saved = [F.coalesce((F.col(f"m{i}") - 1) * F.col(f"c{i}"), F.lit(0)) for i in range(1, width + 1)]
    first = F.col("m1").isNotNull().cast("int")
    return joined.select(
        *rows.columns,
        F.coalesce(F.max("ends").over(conversation), F.lit(0)).alias("leaf"),
        *((sum(saved[i:], F.coalesce(F.sum(sum(saved)).over(later), F.lit(0)))).alias(f"s{i + 1}") for i in range(width)),
        *(F.col(f"m{i + 1}").isNotNull().cast("int").alias(f"d{i}") for i in range(width)),
        F.coalesce(F.lead(first).over(conversation.orderBy("block")), F.lit(0)).alias(f"d{width}"),
    )


def _ends(rows: DataFrame, width: int) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in order, joined by commas.

    Runs of ids are put together by all tasks. A hash must read a node's whole list in
    order, so one task streams through a node's runs and holds one of them at a time.
    """
    path = [F.col(f"t{i}") for i in range(1, width + 1)]
    final = rows.where(F.col("n_turns") <= (F.col("block") + 1) * width)
    at = [
        F.when(F.col("n_turns") == 0, F.lit(0)).otherwise(F.col(name).bitwiseXOR(_path_hash(seed, path))).alias(name)
        for seed, name in enumerate(_NODE)
    ]
    runs = (
        final.select(*at, "conv_id", F.shiftright("conv_id", _RUN_BITS).alias("run"))
        .groupBy(*_NODE, "run")
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition(*_NODE)
        .sortWithinPartitions(*_NODE, "run")
    )

    def task(batches):
        node, digest = None, None
        for rows in columns(batches, *_NODE, "ids"):
            done = []
            for a, b, ids in zip(*rows):
                if (a, b) == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), sha256(ids.encode())
            yield from batch(done)
        if node is not None:
            yield from batch([(*node, digest.hexdigest())])

    def batch(rows):
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], [*_NODE, "ends_sha256"])

    return map_batches(runs, task, "node_a long, node_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row per node of the trie of all conversations' first turns.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list further
    conv_ids, without any turns. Returns conv_id (the node's smallest member), depth,
    parent_conv_id (the parent's conv_id), n_convs (conversations that start with the
    node), n_children, n_leaves (childless nodes in the subtree), saved_tokens (characters
    that sharing saves in the subtree) and ends_sha256 (over the ids of conversations that
    end at the node). conv_id and depth identify a node.

    Turns go by ``turn``, null first; turns that share a number go in a fixed order of
    their content, and repeated rows are turns of their own. Null roles and texts count as
    empty, rows without conv_id are ignored, and so are other columns. Without any
    conversation there is no node, not even the root.
    """
    rows = turn_rows(turns.select("conv_id", "turn", "role", "text"), width)
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        silent = silent.join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
        zeros = {"block": 0, "n_turns": 0, "node_a": 0, "node_b": 0}
        rows = rows.unionByName(
            silent.select("conv_id", *(F.lit(0).cast(rows.schema[c].dataType).alias(c) for c in zeros)), allowMissingColumns=True
        )
    rows = stored(rows, "conversation-turns")

    def of_level(name: str, first: int, last: int) -> str:
        sums = ", ".join(f"sum({name}{i})" for i in range(first, last + 1))
        return f"element_at(array({sums}), cast(greatest({width} - bit_count(grouping_id()) + {1 - first}, 1) AS int))"

    measures = f"sum(leaf) AS n_leaves, {of_level('s', 1, width)} AS saved_tokens, {of_level('d', 0, width)} AS n_children"
    prefixes = _all_prefixes(_with_member_figures(rows, width), width, measures)
    path = [F.col(f"t{i}") for i in range(1, width + 1)]
    shorter = [F.when(F.col("level") > i, turn) for i, turn in enumerate(path, 1)]
    ids = []
    for seed, name in enumerate(_NODE):
        node = F.col(name)
        ids += [
            F.when(F.col("level") == 0, node).otherwise(node.bitwiseXOR(_path_hash(seed, path))).alias(name),
            F.when(F.col("level") == 1, node)
            .when(F.col("level") > 1, node.bitwiseXOR(_path_hash(seed, shorter)))
            .alias(f"parent_{name}"),
        ]
    nodes = stored(
        prefixes.select(
            "conv_id", (F.col("block") * width + F.col("level")).cast("long").alias("depth"),
            "n_convs", "n_children", "n_leaves", "saved_tokens", *ids,
        ),
        "conversation-trie",
    )
    parents = nodes.select(*(F.col(name).alias(f"parent_{name}") for name in _NODE), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, [f"parent_{name}" for name in _NODE], "left")
        .join(_ends(rows, width), list(_NODE), "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
