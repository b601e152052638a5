"""File sinks and their matching readers: headed CSV, Parquet tables and JSON reports.

CSV follows the spreadsheet convention: fields holding commas, double quotes or
line breaks are quoted with doubled inner quotes, a null is an empty field and
an empty string is a quoted empty field. Reading always uses a declared
schema, so text such as phones keeps leading zeros and decimals stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


#: A CSV file whose fields may hold line breaks is read by one task, so files are kept small.
ROWS_PER_CSV_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_CSV_FILE) -> None:
    """Write ``df`` as a folder of headed CSV files of at most ``rows_per_file`` rows."""
    writer = df.write.mode(mode).option("maxRecordsPerFile", rows_per_file)
    for key, value in CSV_OPTIONS.items():
        if key in ("multiLine",):
            continue
        if value is not None:
            writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(path)


# Marker the reader reports for an unquoted empty field. It must differ from the
# empty string so that a quoted empty field reads back as empty text, not null.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a headed CSV folder, with an explicit schema unless ``schema`` is None.

    An unquoted empty field is null and a quoted empty field is the empty
    string. Without a schema the types are inferred, which costs an extra pass
    and turns text such as phones into numbers; pass the declared schema for feeds.
    """
    if schema is None:
        reader = spark.read.option("inferSchema", "true")
    else:
        reader = spark.read.schema(schema).option("mode", "FAILFAST")
    for key, value in CSV_OPTIONS.items():
        if key == "emptyValue":
            reader = reader.option(key, "")
        elif value is not None:
            reader = reader.option(key, value)
    return reader.option("nullValue", _READ_NULL).csv(path)


#: A row group is read by one task, so groups are kept small.
ROW_GROUP_BYTES = 16 << 20


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, by default replacing what the folder held."""
    writer = df.write.mode(mode).option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a (small) report DataFrame as one JSON-lines file per partition."""
    df.coalesce(1).write.mode("overwrite").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))
