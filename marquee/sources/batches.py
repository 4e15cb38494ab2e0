"""Write-once batch folders: the commit protocol behind the store and the streaming sinks.

Batch ``n`` of writer ``w`` has one fixed folder, ``<w>-<n>``. Its files are written to a hidden
folder first, which is then renamed, so every reader, SQL users of a catalogue table included,
sees either the whole batch or nothing. A batch that is written again (a streaming retry after a
failure, a restarted query replaying its last batch) finds its folder and is left as it is: no
row is stored twice, row ids stay the same, and nothing is ever deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import fs

SNAPSHOT = "snapshot"
HIDDEN = "_writing"  # Spark's readers pass over names that start with an underscore
_NAME = re.compile(r"^(?P<writer>[^_].*)-(?P<batch>[0-9]{12})$")


def write_once(df: DataFrame, path: str, writer: str, batch_id: int) -> str:
    """Write ``df`` as batch ``batch_id`` of ``writer`` under ``path``, unless it is there already."""
    spark, root, name = df.sparkSession, path.rstrip("/"), f"{writer}-{batch_id:012d}"
    folder = f"{root}/{name}"
    if not fs.exists(spark, folder):
        hidden = f"{root}/{HIDDEN}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(hidden)
        fs.move_folder(spark, hidden, folder)
    return folder


def found(spark: SparkSession, path: str) -> list[tuple[str, int, str]]:
    """Writer, number and folder of every batch under ``path``, by one listing."""
    root = path.rstrip("/")
    return [(m["writer"], int(m["batch"]), f"{root}/{m[0]}")
            for m in map(_NAME.match, fs.list_names(spark, root)) if m]


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """The folder of every batch under ``path`` that a reader needs.

    When a snapshot (writer ``snapshot``) folds a single-writer log up to batch ``n``, the
    newest snapshot replaces every batch up to ``n``.
    """
    batches = found(spark, path)
    snapshots = [(batch, folder) for writer, batch, folder in batches if writer == SNAPSHOT]
    if not snapshots:
        return [folder for _, _, folder in batches]
    covered, snapshot = max(snapshots)
    return [snapshot, *[folder for writer, batch, folder in batches if writer != SNAPSHOT and batch > covered]]


def read_committed(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of the committed batches under ``path`` (empty, with ``schema``, if none)."""
    folders = committed_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
