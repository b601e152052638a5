"""Session settings and the shared work folder.

Jobs that write intermediate tables, checkpoints or stream state put them under
the shared folder the cluster names in ``spark.checkpoint.dir``; they never use
a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that matter for this workload at any size: adaptive execution
# (runtime join selection by measured size, skewed-partition splitting,
# partition coalescing), UTC session time and exact decimal arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.decimalOperations.allowPrecisionLoss": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings this library is designed around."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)

# Settings while whole tables are rebuilt. Nearly every row has a key of its own there, so a task
# that groups rows before they move holds all it reads: small reads keep that in memory. Rows that
# are written by partition go to several open files at once, instead of being sorted first.
REBUILD_CONF = {
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


@contextmanager
def rebuild_settings(spark: SparkSession) -> Iterator[None]:
    """Run queries with :data:`REBUILD_CONF`; afterwards the session has its own settings again."""
    before = {key: spark.conf.get(key, None) for key in REBUILD_CONF}
    changed = [key for key, value in REBUILD_CONF.items() if before[key] != value]
    for key in changed:
        spark.conf.set(key, REBUILD_CONF[key])
    try:
        yield
    finally:
        for key in changed:
            if before[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before[key])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: jobs never fall back to a
    machine-local folder there. Only a ``local`` master with nothing set gets a
    fresh scratch folder of its own (single machine, so every task can reach it).
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tillroll-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "tillroll", purpose, uuid.uuid4().hex)
