"""Rebuilds read their tables in small parts, and leave the session's settings as they were."""

from pyspark.sql import functions as F

from tillroll.session import REBUILD_CONF, rebuild_settings
from tillroll.sources.sinks import write_table


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = 6_000_000  # 8 bytes each that don't compress
    write_table(spark.range(0, rows, 1, 1).select(F.xxhash64("id").alias("value")), path)
    with rebuild_settings(spark):
        per_task = spark.read.parquet(path).groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in per_task) == rows
    assert max(n for _, n in per_task) <= rows / 2


def test_settings_come_back_after_an_error(spark):
    before = {key: spark.conf.get(key, None) for key in REBUILD_CONF}
    try:
        with rebuild_settings(spark), rebuild_settings(spark):
            assert {key: spark.conf.get(key) for key in REBUILD_CONF} == REBUILD_CONF
            raise KeyError
    except KeyError:
        pass
    assert {key: spark.conf.get(key, None) for key in REBUILD_CONF} == before
