"""A SparkSession configured for the library's jobs.

Adaptive execution re-plans joins and partition counts from runtime sizes: a join side is
broadcast only when its measured shuffle output is under the broadcast threshold, skewed join
partitions are split, and small shuffle partitions are coalesced towards 256 MB.  Adaptive
execution can merge shuffle partitions but not split ordinary ones, so the shuffle partition
count should be sized for the largest shuffle: about its bytes / 256 MB (tens of thousands for
inputs of around 100 TB); smaller stages are coalesced down automatically.  Streaming state lives in
RocksDB on local disk instead of the JVM heap, so state that grows with the number of callers
does not crowd executors.
"""

from __future__ import annotations

import logging
import os
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "salesdesk",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    **overrides: str,
) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS`, then ``overrides`` (dots as ``__``).

    ``shuffle_partitions`` sets ``spark.sql.shuffle.partitions`` (see the module notes).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    for key, value in overrides.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), used to cut lineage.

    On a local master with none configured, a fresh folder is made and set; on a cluster a
    missing setting is an error, because a machine-local folder would not survive lost executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="salesdesk-checkpoints-")
        log.info("no checkpoint folder configured; using %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or os.path.abspath(configured)
