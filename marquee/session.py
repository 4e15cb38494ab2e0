"""Session-level settings the jobs rely on.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables do so under the
shared folder the cluster names in ``spark.checkpoint.dir``. It is read from the session, never
invented here, because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "checkpoints and intermediate tables")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """Where the jobs keep table ``name`` between runs: in ``marquee.tables.path``, or else under the
    checkpoint folder."""
    root = spark.conf.get("marquee.tables.path", None) or f"{checkpoint_root(spark)}/marquee/tables"
    return f"{root.rstrip('/')}/{name}"


# Settings worth having for these jobs on any cluster: adaptive execution re-plans joins and
# partition counts at run time and splits skewed shuffle partitions; 256 MB shuffle
# partitions keep aggregation and sort buffers well inside executor memory; RocksDB keeps
# large streaming state (per-pair rater state) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for jobs reading ``input_bytes``.

    One partition per ``partition_bytes`` of input, so the largest shuffle (a full pass over
    the ratings) has partitions of roughly that size; adaptive execution then merges small
    ones. 100 TB of ratings gives about 400,000 partitions.
    """
    return max(minimum, -(-int(input_bytes) // partition_bytes))


def configure(spark: SparkSession, overrides: dict | None = None) -> None:
    """Apply ``RECOMMENDED_CONF`` (and ``overrides``) for every runtime setting still unset.

    Settings the cluster or the caller chose are kept; static settings such as the state
    store provider take effect for streaming queries started afterwards.
    """
    wanted = dict(RECOMMENDED_CONF)
    wanted.update(overrides or {})
    for key, value in wanted.items():
        if not spark.conf.isModifiable(key):
            continue
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
