"""Reading the raw retail feeds with their declared schemas."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import FEED_SCHEMAS


def feed_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed from ``<data_dir>/<name>.parquet`` with its declared schema.

    The schema is given to the reader, so no file footer is read to infer it and
    columns are matched by name (extra stored columns are ignored).
    """
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))


#: Bytes at the end of a file that tell its content; a Parquet footer lies there, with the sizes and extremes of all columns.
TAIL_BYTES = 1 << 18


def file_digests(spark: SparkSession, path: str) -> list[str]:
    """One digest per data file under ``path``, from its name, size, time and last bytes, in name order.

    A rewritten file is told apart even where its size and time stay the same. The cost
    grows with the number of files, not with their rows.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = [], fs.listFiles(root, True)
    while found.hasNext():
        file = found.next()
        if not file.getPath().getName().startswith(("_", ".")):
            files.append((file.getPath(), file.getLen(), file.getModificationTime()))

    def digest(file: tuple) -> str:
        at, size, changed = file
        content = fs.open(at)
        try:
            content.seek(max(0, size - TAIL_BYTES))
            tail = jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(content)
        finally:
            content.close()
        return f"{at.toString()} {size} {changed} {tail}"

    with ThreadPoolExecutor(max_workers=32) as pool:
        return sorted(pool.map(digest, files))


@dataclass(frozen=True)
class Feeds:
    """The four core retail feeds as DataFrames."""

    customers: DataFrame
    products: DataFrame
    transactions: DataFrame
    items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "shop_customers": self.customers,
            "shop_products": self.products,
            "shop_transactions": self.transactions,
            "shop_transaction_items": self.items,
        }


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """The four core feeds of ``data_dir``."""
    return Feeds(
        customers=read_feed(spark, data_dir, "shop_customers"),
        products=read_feed(spark, data_dir, "shop_products"),
        transactions=read_feed(spark, data_dir, "shop_transactions"),
        items=read_feed(spark, data_dir, "shop_transaction_items"),
    )
