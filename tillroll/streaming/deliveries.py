"""Delivery state shared by the incremental and the streaming loaders.

Order lines and headers arrive in deliveries (nightly batches, or stream
micro-batches). The first delivery of an item or of an order is final; later
deliveries of the same id are ignored, even when corrected. A line is matched
with its order's first header as soon as that header has arrived; until then
it waits.

A run commits by writing a marker last. Readers only see committed runs, so a
run that stopped halfway is invisible and is simply redone; rerunning a
committed run is skipped. Nothing is collected except the markers.

Tables that each run joins with are bucketed by the joined key (see
:mod:`tillroll.streaming.buckets`), so a run moves its new rows only:

* ``lines`` - the first delivery of every order line, by item;
* ``headers`` - the first delivery of every order header, by order;
* ``waiting`` - lines that came before their header, by order. An order's first
  header comes once, so each of them is matched once and needs no removal.

Results lie in ``run=<id>`` folders: ``matched`` holds the lines matched with
their header in that run. ``unknown_orders`` holds the orders without a header that
each attempt's new lines name. After ``compact_after`` runs the bucketed tables are
rewritten into few files, without the lines that wait no longer.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.cleanse import unknown_references
from tillroll.operators.contacts import keep_first
from tillroll.schemas import SHOP_TRANSACTION_ITEMS, SHOP_TRANSACTIONS
from tillroll.sources.sinks import path_exists, write_table
from tillroll.streaming.buckets import BucketedTable

LINE_COLUMNS = [f.name for f in SHOP_TRANSACTION_ITEMS.fields]
HEADER_COLUMNS = [f.name for f in SHOP_TRANSACTIONS.fields]
# Header columns carried onto a matched line, renamed so they do not clash.
HEADER_AS = {c: f"header_{c}" for c in HEADER_COLUMNS if c != "transaction_id"}


ITEM_IDS = StructType([StructField("item_id", SHOP_TRANSACTION_ITEMS["item_id"].dataType)])
ORDER_IDS = StructType([SHOP_TRANSACTIONS["transaction_id"]])
#: Tables that runs join with: their columns, and the key they are bucketed by.
REMEMBERED = {
    "lines": (SHOP_TRANSACTION_ITEMS, "item_id"),
    "headers": (SHOP_TRANSACTIONS, "transaction_id"),
    "waiting": (SHOP_TRANSACTION_ITEMS, "transaction_id"),
    "seen_ids": (ITEM_IDS, "item_id"),
}

COMMITS = "run long, last_batch long, attempt string, generation int, buckets int"


def _with_run(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("run", LongType())])


@dataclass(frozen=True)
class Memory:
    """The bucketed tables as one run finds them, and the attempt under which it adds to them."""

    tables: dict[str, BucketedTable]
    generation: int
    buckets: int
    before: list[str]
    attempt: str

    def add(self, name: str, rows: DataFrame) -> None:
        self.tables[name].add(rows, self.attempt)

    def earlier(self, name: str) -> DataFrame:
        """Rows of committed runs."""
        return self.tables[name].rows(self.before)

    def added(self, name: str) -> DataFrame:
        """Rows that this run added."""
        return self.tables[name].rows([self.attempt])

    def all(self, name: str) -> DataFrame:
        return self.tables[name].rows([*self.before, self.attempt])


class DeliveryState:
    """The stored state of one loader under ``root``.

    ``buckets`` counts the buckets of a new state; choose it so that one bucket of the ids fits a
    task. ``compact`` can change it later.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64, compact_after: int = 30):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.compact_after = compact_after

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _commits(self) -> DataFrame:
        """One small marker row per committed run or compaction."""
        commits = self.path("commits")
        if not path_exists(self.spark, commits):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).json(commits)

    def committed_runs(self) -> list[int]:
        """Ids of committed runs."""
        return sorted({int(r["run"]) for r in self._commits().where("run IS NOT NULL").collect()})

    def last_committed_batch(self) -> int | None:
        return self._commits().agg(F.max("last_batch")).first()[0]

    def _tables(self, generation: int, buckets: int) -> dict[str, BucketedTable]:
        root = self.path(f"memory-{generation}-{buckets}")
        return {
            name: BucketedTable(self.spark, os.path.join(root, name), schema, key, buckets)
            for name, (schema, key) in REMEMBERED.items()
        }

    def memory(self) -> Memory:
        """The bucketed tables for one run, compacted first if many runs have added to them."""
        memory = self._memory()
        if len(memory.before) <= self.compact_after:
            return memory
        self.compact()
        return self._memory()

    def _memory(self) -> Memory:
        markers = self._commits().where("attempt IS NOT NULL").collect()
        generation = max((m["generation"] for m in markers), default=0)
        current = [m for m in markers if m["generation"] == generation]
        buckets = current[0]["buckets"] if current else self.buckets
        return Memory(self._tables(generation, buckets), generation, buckets, [m["attempt"] for m in current], uuid.uuid4().hex)

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the bucketed tables into one file a bucket, in ``buckets`` buckets if given.

        Readers and later runs use the new files once the marker is written. The old ones stay.
        """
        memory = self._memory()
        buckets = buckets or memory.buckets
        rewritten = self._tables(memory.generation + 1, buckets)
        for name, table in memory.tables.items():
            if not path_exists(self.spark, table.folder):
                continue
            rows = memory.earlier(name)
            if name == "waiting":
                rows = rows.join(memory.earlier("headers").select("transaction_id"), "transaction_id", "left_anti")
            rewritten[name].add(rows.repartition(buckets, table.key), memory.attempt)
        self._mark(None, None, memory.attempt, memory.generation + 1, buckets)

    def read(self, name: str, schema: StructType, runs: list[int] | None = None) -> DataFrame:
        """Rows of ``name`` from the committed runs (or the given runs), without the run column."""
        runs = self.committed_runs() if runs is None else runs
        path = self.path(name)
        if not runs or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        full = self.spark.read.schema(_with_run(schema)).parquet(path)
        return full.where(F.col("run").isin(runs)).select(*schema.fieldNames())

    def write(self, name: str, df: DataFrame, run: int) -> None:
        """Write ``df`` as the ``run`` partition of ``name`` (replacing only that partition)."""
        # the partition's own folder, so that an empty result also replaces what a stopped run left
        write_table(df, os.path.join(self.path(name), f"run={run}"))

    def commit(self, run: int, last_batch: int | None, memory: Memory | None = None) -> None:
        """Make ``run`` visible, with what it added to ``memory``."""
        if memory is None:
            self._mark(run, last_batch, None, None, None)
        else:
            self._mark(run, last_batch, memory.attempt, memory.generation, memory.buckets)

    def _mark(self, *marker: object) -> None:
        self.spark.createDataFrame([marker], COMMITS).coalesce(1).write.mode("append").json(self.path("commits"))


def _matched_schema() -> StructType:
    fields = list(SHOP_TRANSACTION_ITEMS.fields)
    for f in SHOP_TRANSACTIONS.fields:
        if f.name != "transaction_id":
            fields.append(type(f)(HEADER_AS[f.name], f.dataType, True))
    return StructType(fields)


MATCHED_SCHEMA = _matched_schema()


def apply_deliveries(
    state: DeliveryState,
    run: int,
    new_lines: DataFrame,
    new_headers: DataFrame,
    last_batch: int | None = None,
    on_matched: Callable[[DataFrame, int], None] | None = None,
) -> bool:
    """Apply one run of deliveries; returns False when the run was already committed.

    ``new_lines`` and ``new_headers`` hold the rows delivered in this run (the
    feeds' columns). ``on_matched(matched, run)`` may write derived outputs of
    the lines matched in this run before the run commits.
    """
    if run in state.committed_runs():
        return False
    memory = state.memory()
    lines = keep_first(
        new_lines.select(*LINE_COLUMNS).where(F.col("item_id").isNotNull()), ["item_id"], ["batch_id", "loaded_at"]
    )
    headers = keep_first(
        new_headers.select(*HEADER_COLUMNS).where(F.col("transaction_id").isNotNull()),
        ["transaction_id"],
        ["batch_id", "loaded_at"],
    )
    # stored once and read back, so that first deliveries are told apart once
    memory.add("lines", lines.join(memory.earlier("lines").select("item_id"), "item_id", "left_anti"))
    memory.add("headers", headers.join(memory.earlier("headers").select("transaction_id"), "transaction_id", "left_anti"))

    first_lines = memory.added("lines").where(F.col("transaction_id").isNotNull())
    known = memory.all("headers")
    # stored, so that the few lines that wait are found without moving all new lines
    folder = os.path.join(state.path("unknown_orders"), memory.attempt)
    write_table(unknown_references(first_lines, "transaction_id", known, "transaction_id"), folder)
    unknown = state.spark.read.schema(ORDER_IDS).parquet(folder)
    memory.add("waiting", first_lines.join(unknown, "transaction_id", "left_semi"))
    matched = _with_header(first_lines, known).unionByName(_with_header(memory.earlier("waiting"), memory.added("headers")))
    state.write("matched", matched, run)
    if on_matched is not None:
        on_matched(state.read("matched", MATCHED_SCHEMA, [run]), run)
    state.commit(run, last_batch, memory)
    return True


def _with_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    renamed = headers.select("transaction_id", *[F.col(c).alias(a) for c, a in HEADER_AS.items()])
    return lines.join(renamed, "transaction_id").select(*MATCHED_SCHEMA.fieldNames())
