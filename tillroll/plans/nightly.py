"""Publishing nightly deliveries of orders and lines: write, audit, then publish.

A delivery is all rows of both feeds with one ``batch_id``. Its rows are written first, each
with the row rules it breaks, and stay invisible. The audit then decides whether the delivery
is published or aborted, and one manifest file names the decisions of a whole run. Readers
follow the manifest only, so a night is wholly visible or wholly absent, wherever a run stops.

Folders under the root: ``shop_transactions`` and ``shop_transaction_items`` hold the rows by
run, ``manifest`` one row per judged delivery with the run that wrote it. Rows of
a run that never reached the manifest are never read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleanse import rule_violations
from tillroll.schemas import FEED_SCHEMAS
from tillroll.sources.sinks import path_exists, write_table

TABLES = ("shop_transactions", "shop_transaction_items")
MANIFEST = (
    "batch_id bigint, rows_delivered bigint, rows_bad bigint, clean_pct double,"
    " broken_rules array<string>, outcome string, run string"
)


class NightlyStore:
    """Published and aborted deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def manifest(self) -> DataFrame:
        """One row per judged delivery, with its audit and the run that wrote it."""
        path = os.path.join(self.root, "manifest")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).json(path)

    def publish(self, deliveries: dict[str, DataFrame], min_clean_pct: float = 95) -> DataFrame:
        """Judge the deliveries that the manifest doesn't name yet, and return the manifest.

        ``deliveries`` has the rows of both feeds by name; those of judged deliveries are left
        out, so a rerun publishes nothing twice. A delivery is published when at least
        ``min_clean_pct`` percent of its rows break no row rule (repeated rows count each time).
        """
        run = uuid.uuid4().hex
        judged = self.manifest().select("batch_id")
        for name in TABLES:
            rows = deliveries[name].join(judged, "batch_id", "left_anti")
            columns = FEED_SCHEMAS[name].fieldNames()
            labelled = rows.select(*columns, rule_violations(name, columns).alias("broken_rules"), F.lit(run).alias("run"))
            # a night's rows meet in few files, which readers find by their range; a very large night is split by its size
            together = labelled.hint("rebalance", "batch_id").sortWithinPartitions("batch_id")
            write_table(together, self._path(name), ["run"], "append")
        audit = self._audit(run, min_clean_pct)
        if not audit.isEmpty():
            self._commit(audit)
        return self.manifest()

    def _audit(self, run: str, min_clean_pct: float) -> DataFrame:
        """The verdict on each delivery that ``run`` wrote."""
        written = [self._rows(name).where(F.col("run") == run).select("batch_id", "broken_rules") for name in TABLES]
        # rows that break the same rules are counted together before the names are put into one list
        kinds = written[0].unionByName(written[1]).groupBy("batch_id", "broken_rules").agg(F.count("*").alias("n"))
        is_bad = F.size("broken_rules") > 0
        counts = kinds.groupBy("batch_id").agg(
            F.sum("n").alias("rows_delivered"),
            F.coalesce(F.sum(F.when(is_bad, F.col("n"))), F.lit(0)).alias("rows_bad"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("broken_rules")))).alias("broken_rules"),
        )
        clean = 100 * (F.col("rows_delivered") - F.col("rows_bad"))
        passes = clean >= F.lit(float(min_clean_pct)) * F.col("rows_delivered")
        return counts.select(
            "batch_id", "rows_delivered", "rows_bad", (clean / F.col("rows_delivered")).alias("clean_pct"), "broken_rules",
            F.when(passes, "published").otherwise("aborted").alias("outcome"), F.lit(run).alias("run"),
        )

    def _commit(self, audit: DataFrame) -> None:
        """Name the audited deliveries in the manifest: one file, which appears whole or not at all."""
        audit.coalesce(1).write.mode("append").json(os.path.join(self.root, "manifest"))

    def published(self, name: str) -> DataFrame:
        """The good rows of all published deliveries of a feed."""
        return self._of(name, "published").where(F.size("broken_rules") == 0).drop("broken_rules")

    def quarantine(self, name: str) -> DataFrame:
        """Rows of published deliveries that break row rules, with the rules."""
        return self._of(name, "published").where(F.size("broken_rules") > 0)

    def aborted(self, name: str) -> DataFrame:
        """All rows of aborted deliveries, kept aside for repair, with the rules that they break."""
        return self._of(name, "aborted")

    def _of(self, name: str, outcome: str) -> DataFrame:
        named = self.manifest().where(F.col("outcome") == outcome).select("run", "batch_id")
        return self._rows(name).join(named, ["run", "batch_id"], "left_semi").drop("run")

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _rows(self, name: str) -> DataFrame:
        schema = self.spark.createDataFrame([], FEED_SCHEMAS[name]).selectExpr("*", "array('') AS broken_rules", "'' AS run").schema
        if not path_exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name)).select(*schema.fieldNames())
