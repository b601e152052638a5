"""Growing tables whose rows stay in the bucket of their key.

What a loader has to remember, such as every item id seen so far, grows with each run. Here
such rows are stored in a fixed number of buckets by the hash of their key, so that Spark joins
new rows with them by moving the new rows only.

Rows carry the attempt that wrote them, and readers name the attempts that count. What a
stopped run left is therefore never seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketedTable:
    """Rows of ``schema`` in ``folder``, in ``buckets`` buckets by ``key``; appended, never changed."""

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    buckets: int

    def add(self, rows: DataFrame, attempt: str) -> None:
        """Append ``rows`` under ``attempt``."""
        self._declare()
        rows.select(*self.schema.fieldNames(), F.lit(attempt).alias("attempt")).write.insertInto(self._name)

    def rows(self, attempts: Sequence[str]) -> DataFrame:
        """The rows that ``attempts`` wrote."""
        self._declare()
        # a stream's batches are written by a session of their own, so this one may know an older list of files
        self.spark.catalog.refreshTable(self._name)
        stored = self.spark.table(self._name).where(F.col("attempt").isin(list(attempts)))
        return stored.select(*self.schema.fieldNames())

    @property
    def _name(self) -> str:
        return "tillroll_" + hashlib.sha256(self.folder.encode()).hexdigest()[:24]

    def _declare(self) -> None:
        """Make the folder known to the session's catalogue, which alone can tell Spark about buckets."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        folder = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} ({columns}, attempt STRING) USING parquet"
            f" CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{folder}'"
        )
