"""Batch-keyed change logs: the sink behind every ``foreachBatch`` query.

A change log is a folder of write-once batch folders (``sources.batches``): a replayed batch
is stored once, and rows carry ``batch_id``. Readers take, for each key, the rows of the newest
batch that wrote the key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.sources.batches import SNAPSHOT, read_committed, write_once


def writer_name(checkpoint: str) -> str:
    """A name that is stable for one query (its checkpoint) across restarts."""
    return "q" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def write_log_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write batch ``batch_id`` of the change log at ``path``."""
    write_once(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path, "batch", batch_id)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row ever written to the change log (``schema`` plus ``batch_id``)."""
    return read_committed(spark, path, f"{schema}, batch_id bigint")


def compact_log(spark: SparkSession, path: str, schema: str, fold) -> int | None:
    """Fold a change log into a snapshot so that readers skip the batches it covers.

    ``fold`` turns the log rows (``schema`` plus ``batch_id``) into rows of ``schema`` that a
    reader folds to the same result: the latest rows per key for latest-wins logs, partial
    aggregates for additive ones. The snapshot covers the newest committed batch; a batch
    still being written has a higher id and stays visible. Returns the covered batch id.
    Safe to run while the stream runs; nothing is deleted.
    """
    log = read_log(spark, path, schema)
    covered = log.agg(F.max("batch_id")).first()[0]
    if covered is None:
        return None
    snapshot = fold(log.where(F.col("batch_id") <= covered)).withColumn("batch_id", F.lit(covered).cast("bigint"))
    write_once(snapshot, path, SNAPSHOT, int(covered))
    return int(covered)


def latest_fold(keys: list[str]):
    """A ``compact_log`` fold for latest-wins logs: the newest rows per key."""
    return lambda log: latest_per_key(log, keys).drop("batch_id")


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """The rows holding the highest ``order`` for each key (all of them on a tie)."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_top", F.max(order).over(w)).where(F.col(order) == F.col("_top")).drop("_top")


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None,
          state_partitions: int | None = None, spark: SparkSession | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint; ``available_now`` ends when the input is consumed.

    ``state_partitions`` (with ``spark``) sets the shuffle and state-store partition count of
    a stateful query. The stream copies the session settings when it starts and a restart
    keeps the count recorded in its checkpoint, so the session setting is changed only while
    the query starts.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if not state_partitions or spark is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def to_console(stream: DataFrame, checkpoint: str, rows: int = 20) -> StreamingQuery:
    """Print the rows of each micro-batch (append mode), for watching a feed by eye."""
    writer = stream.writeStream.format("console").outputMode("append").option("numRows", rows)
    return start(writer, checkpoint, available_now=False)
