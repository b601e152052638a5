"""Relational database sink and source through Spark's JDBC data source.

Loads replace the target table's rows (truncating, so the table definition
stays) in batches, with column names lower-cased as relational targets expect;
reads split a large table into partitions on a numeric column so executors
read it in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> int:
    """Empty ``table`` and load ``df`` into it; return the row count read back from the database."""
    lowered = df.select([F.col(c).alias(c.lower()) for c in df.columns])
    (
        lowered.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )
    return read_jdbc(df.sparkSession, url, f"(SELECT COUNT(*) AS n FROM {table}) counted", properties).first()["n"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
