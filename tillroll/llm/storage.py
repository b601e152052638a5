"""Reading, storing and mapping the tables of the corpus jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import tillroll
from tillroll.session import new_run_dir

#: Rows that a task turns into Python values at a time.
SLICE = 256


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return it as read back.

    What follows then starts from a table that survives lost executors, and its
    shuffles can be re-planned from measured sizes.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole_text(text: str = "text"):
    """The text column with null read as an empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` whose workers also look for this package where the driver has it."""
    environment = df.sparkSession.sparkContext.environment
    home = str(Path(tillroll.__file__).parents[1])
    known = environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [home, known]))
    return df.mapInArrow(task, schema)


def columns(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[list, ...]]:
    """The named columns as lists, for some rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            yield tuple(part.column(name).to_pylist() for name in names)
