"""Merging the many small batches of a table into few large files while writers and readers go on.

Merged rows lie beside the batches in folders that Spark's readers pass over. A list, which appears in one
step after the rows, names the merged folders and the last batch of each writer that they hold. A reader
follows the newest list: it takes these folders and every batch that came later. So it sees each row once
before, during and after a merge, and a merge that stops half way changes nothing. The batches stay where
they are: SQL over the catalogue's table goes on reading them, and gets the same rows.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import batches, fs

MERGED = "_merged"
FILE_BYTES = 512 * 1024 * 1024


def _newest_list(spark: SparkSession, root: str) -> tuple[int, list[str], dict[str, int]]:
    """Number, merged folders and last merged batch by writer of the newest list."""
    lists = [name for name in fs.list_names(spark, f"{root}/{MERGED}/lists") if not name.startswith("_")]
    if not lists:
        return 0, [], {}
    content = json.loads(fs.read_text(spark, f"{root}/{MERGED}/lists/{lists[-1]}"))
    return int(lists[-1].partition("-")[0]), content["folders"], content["last"]


def _publish(spark: SparkSession, root: str, number: int, folders: list[str], last: dict[str, int]) -> None:
    name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
    fs.write_text(spark, f"{root}/{MERGED}/lists/_{name}", json.dumps({"folders": folders, "last": last}))
    fs.move_folder(spark, f"{root}/{MERGED}/lists/_{name}", f"{root}/{MERGED}/lists/{name}")


def _later(spark: SparkSession, root: str, last: dict[str, int]) -> list[tuple[str, int, str]]:
    """The batches that no merge holds. A writer's batches appear in order, so its last one tells."""
    return [b for b in batches.found(spark, root) if b[1] > last.get(b[0], -1)]


def read(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of the table at ``path`` (empty, with ``schema``, if there are none)."""
    root = path.rstrip("/")
    _, folders, last = _newest_list(spark, root)
    folders = [f"{root}/{MERGED}/{name}" for name in folders] + [b[2] for b in _later(spark, root, last)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def compact(spark: SparkSession, path: str, schema, file_bytes: int = FILE_BYTES) -> int:
    """Merge the batches written since the last merge; returns how many there were.

    Files get about ``file_bytes``. Earlier merged folders below that size are merged again, larger ones
    stay, so the work follows the new rows and not the table. One job at a time merges a table.
    """
    root = path.rstrip("/")
    number, folders, last = _newest_list(spark, root)
    later = _later(spark, root, last)
    if not later:
        return 0
    sizes = {name: fs.size(spark, f"{root}/{MERGED}/{name}") for name in folders}
    small = [name for name in folders if sizes[name] < file_bytes]
    total = sum(sizes[name] for name in small) + sum(fs.size(spark, folder) for _, _, folder in later)
    rows = spark.read.schema(schema).parquet(*[f"{root}/{MERGED}/{name}" for name in small], *[b[2] for b in later])
    name = f"rows-{uuid.uuid4().hex[:12]}"
    rows.coalesce(max(1, math.ceil(total / file_bytes))).write.parquet(f"{root}/{MERGED}/{name}")
    for writer, batch, _ in later:
        last[writer] = max(batch, last.get(writer, -1))
    _publish(spark, root, number + 1, [n for n in folders if n not in small] + [name], last)
    return len(later)
