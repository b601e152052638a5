"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored


def _hung_on_least(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other): each ``other`` linked to the least of its node's others and the node."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")).hint("rebalance")
    return pairs.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """node and component (its least node) for every node of ``links`` (two integer columns).

    Rounds hang larger, then smaller neighbours on the least one until only stars are
    left, which takes about log2 rounds of the longest chain. Each round is stored, so a
    lost executor repeats one round at most. Rows with a null and loops are left out.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges = stored(edges.distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        larger = _hung_on_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        larger = larger.distinct()
        hung = _hung_on_least(larger)
        smaller = hung.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        edges = stored(smaller.where("node != other").distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % 1_000_000_007)).first()
        if state == before:
            return edges.select("node", F.col("other").alias("component"))
