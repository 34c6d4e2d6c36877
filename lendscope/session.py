"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC days for arrival dates, ANSI
# arithmetic so an overflow raises instead of wrapping, and adaptive
# execution so joins switch to broadcast only when a side proves small at
# run time and skewed partitions are split. The web UI stays off: batch
# jobs report through their outputs and the event log.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming join and aggregation state lives in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def cluster_conf(total_cores: int, input_bytes: int = 0, executor_memory_gb: int = 16) -> dict[str, str]:
    """Partition sizing for a cluster with ``total_cores`` task slots.

    Scans split files into 256 MB pieces. Shuffles start with enough
    partitions that a full-table shuffle of ``input_bytes`` (a loan merge or
    de-duplication) puts about 256 MB in each, and never fewer than four per
    core; adaptive execution then coalesces the small ones toward 256 MB, so
    the many aggregations that shuffle only a few rows per group stay cheap.
    Partitions more than five times the median (and over 1 GB) count as
    skewed and are split, so a key holding a third of the rows is spread
    over many tasks.
    """
    target = 256 * 1024 * 1024
    shuffle_partitions = max(200, 4 * total_cores, -(-input_bytes // target))
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
        # Broadcast only sides proven small at run time; 64 MB fits every
        # executor's memory many times over.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.executor.memory": f"{executor_memory_gb}g",
    }


def build_session(master: str | None = None, app_name: str = "lendscope", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, which all executors can read and write.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``setCheckpointDir``). Where neither is set it lies in the SQL warehouse,
    which a cluster shares too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder name below the shared work folder."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
