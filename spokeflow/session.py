"""Session helpers: the shared folder for job outputs and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
TABLES_CONF = "spark.spokeflow.tables"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh local
    folder is used (and set as the checkpoint folder); on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="spokeflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/spokeflow/{name}-{uuid.uuid4().hex[:12]}"


def tables_folder(spark: SparkSession) -> str:
    """Where named tables live from run to run.

    The setting ``spark.spokeflow.tables``, or a folder in the shared folder if it is unset.
    """
    return (spark.conf.get(TABLES_CONF, None) or f"{shared_dir(spark)}/spokeflow/tables").rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used before a result is both written and returned, so it is not computed
    twice and survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, cores: int = 8) -> dict[str, str]:
    """Spark settings sized for reading ``input_bytes`` of line tables.

    Shuffles start with about one partition per 256 MB of input (at least
    two per core) and adaptive execution merges small ones and splits skewed
    ones at run time; scans read 256 MB splits.  Streaming state lives in
    RocksDB so it can grow past executor memory.
    """
    partitions = max(2 * cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
