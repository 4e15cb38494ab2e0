"""Message topics: a Kafka cluster, or a message log kept as Parquet files in Kafka's layout.

Both deliver rows of ``key, value, topic, partition, offset, timestamp, timestampType``, so
every decoding job works unchanged on either. The file log exists for environments without
a broker (tests, replays of exported history); it has the same per-query checkpointing as a
Kafka source and is read file by file.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sources import fs

# What one micro-batch takes of a backlog unless the caller says otherwise.
BATCH_FILES = 64
BATCH_OFFSETS = 20_000_000


@dataclass(frozen=True)
class Topics:
    """Where topics live: ``bootstrap_servers`` of a Kafka cluster, or ``log_path`` of a file log.

    ``log_path`` may be a folder or a glob of Parquet message files; ``options`` are passed to
    the Kafka reader and writer (security settings, for example).
    """

    bootstrap_servers: str | None = None
    log_path: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if bool(self.bootstrap_servers) == bool(self.log_path):
            raise ValueError("give exactly one of bootstrap_servers or log_path")


def _kafka(reader, topics: Topics, topic: str):
    reader = reader.format("kafka").option("kafka.bootstrap.servers", topics.bootstrap_servers)
    for k, v in topics.options.items():
        reader = reader.option(k, v)
    return reader.option("subscribe", topic)


def stream_topic(spark: SparkSession, topics: Topics, topic: str, starting_offsets: str = "earliest",
                 max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int = BATCH_OFFSETS, checkpoint: str | None = None) -> DataFrame:
    """Messages of ``topic`` as a stream.

    ``starting_offsets`` is ``earliest`` or ``latest`` (Kafka's own values). On a file log,
    ``latest`` means messages in files written after the query is first defined. That time is kept
    beside the query's ``checkpoint``, so that a restart also reads what arrived in between, as
    Kafka does. Micro-batches are
    bounded by ``max_offsets_per_trigger`` messages on Kafka and ``max_files_per_trigger``
    files (``BATCH_FILES`` if none is given) on a file log, so a backlog is worked off in batches of a known size.
    """
    if topics.bootstrap_servers:
        reader = _kafka(spark.readStream, topics, topic).option("startingOffsets", starting_offsets)
        return reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger).load()
    reader = spark.readStream.schema(schemas.MESSAGES).option("recursiveFileLookup", True)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or BATCH_FILES)
    messages = reader.parquet(topics.log_path)
    if starting_offsets == "latest":
        start = _first_start(spark, checkpoint)
        messages = messages.where(F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(start)))
    return messages.where(F.col("topic") == F.lit(topic)).select(*schemas.MESSAGES.fieldNames())


def _first_start(spark: SparkSession, checkpoint: str | None) -> int:
    """Milliseconds at which the query with this checkpoint was defined for the first time."""
    now = int(time.time() * 1000)
    if checkpoint is None:
        return now
    path = f"{checkpoint.rstrip('/')}-start/{now}"
    earlier = fs.list_names(spark, path.rpartition("/")[0])
    if earlier:
        return min(int(name) for name in earlier)
    fs.write_text(spark, path, "")
    return now


def read_topic(spark: SparkSession, topics: Topics, topic: str) -> DataFrame:
    """Every message of ``topic`` now in the topic, as a batch DataFrame."""
    if topics.bootstrap_servers:
        reader = _kafka(spark.read, topics, topic)
        return reader.option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
    messages = spark.read.schema(schemas.MESSAGES).option("recursiveFileLookup", True).parquet(topics.log_path)
    return messages.where(F.col("topic") == F.lit(topic))


def publish(messages: DataFrame, topics: Topics, topic: str, partitions: int = 6) -> None:
    """Write ``key, value`` rows to ``topic``.

    On Kafka the broker assigns partitions and offsets. On a file log the rows are spread over
    ``partitions`` partitions and numbered after the highest offset already there, each
    partition's offsets consecutive. As many tasks write as ``messages`` has partitions; what is
    broadcast has one row per task and topic partition.
    """
    if topics.bootstrap_servers:
        writer = messages.select("key", "value").write.format("kafka")
        writer = writer.option("kafka.bootstrap.servers", topics.bootstrap_servers).option("topic", topic)
        for k, v in topics.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark = messages.sparkSession
    folder = topics.log_path.rstrip("/*")
    if fs.exists(spark, folder) and fs.list_names(spark, folder):
        existing = read_topic(spark, topics, topic).groupBy("partition").agg(
            (F.max("offset") + 1).alias("_base"))
    else:
        existing = spark.createDataFrame([], "partition int, _base bigint")
    # Every writing task deals its rows to all partitions in turn. The written rows are counted by
    # task and partition, which tells where each task's offsets start.
    task, row = F.spark_partition_id(), F.monotonically_increasing_id()
    dealt = messages.select("key", "value", task.alias("_task"), row.alias("_row")).checkpoint()
    dealt = dealt.withColumn("_row", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))).withColumn(
        "partition", F.pmod(F.col("_row") + F.col("_task"), F.lit(partitions)).cast("int"))
    earlier = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("partition", "_task").count().join(existing, "partition", "left")
              .select("partition", "_task", (F.coalesce("_base", F.lit(0)) + F.coalesce(
                  F.sum("count").over(earlier), F.lit(0))).alias("_start")))
    with_base = dealt.join(F.broadcast(starts), ["partition", "_task"])
    out = with_base.select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.col("_start") + F.floor(F.col("_row") / partitions)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    out.write.parquet(f"{folder}/{topic}-{uuid.uuid4().hex[:12]}")

