"""The ratings and movies store: two tables in a namespace, written batch by batch.

A store is a root folder holding ``ratings/`` and ``movies/`` (plus ``quarantine/`` for
rejected records), registered as tables ``<namespace>.ratings`` and ``<namespace>.movies``.
Writes follow ``sources.batches``: each batch appears as a whole in a folder of its own, once,
so re-running a batch (a streaming retry after a failure, say) never adds its rows twice, for
``read`` and for SQL over the catalogue alike.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee import schemas
from marquee.sources import batches, compaction

TABLE_SCHEMAS = {"ratings": schemas.STORED_RATINGS, "movies": schemas.STORED_MOVIES}

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


@dataclass(frozen=True)
class Store:
    """A store rooted at ``root``, registered under ``namespace``."""

    root: str
    namespace: str = "recommendation"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_tables(spark: SparkSession, store: Store) -> None:
    """Create the namespace and both tables if they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{store.namespace}` LOCATION '{store.path('_catalog')}'")
    for table, schema in TABLE_SCHEMAS.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{store.namespace}`.`{table}` ({_ddl(schema)}) USING parquet "
                  f"OPTIONS (recursiveFileLookup 'true') LOCATION '{store.path(table)}'")


def write_batch(df: DataFrame, store: Store, table: str, writer: str, batch_id: int) -> None:
    """Write batch ``batch_id`` of ``writer`` to ``table``; a repeated batch is stored once."""
    batches.write_once(df, store.path(table), writer, batch_id)


def append(df: DataFrame, store: Store, table: str) -> None:
    """Add the rows of a one-off load to ``table``."""
    write_batch(df, store, table, f"load-{uuid.uuid4().hex[:12]}", 0)


def read(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """Every row of ``table``; empty when nothing was written yet."""
    return compaction.read(spark, store.path(table), TABLE_SCHEMAS.get(table, QUARANTINE_SCHEMA))


def compact(spark: SparkSession, store: Store, table: str) -> int:
    """Merge the small batches of ``table`` into few large files; returns how many there were."""
    return compaction.compact(spark, store.path(table), TABLE_SCHEMAS.get(table, QUARANTINE_SCHEMA))


def quarantine(df: DataFrame, store: Store, kind: str, writer: str, batch_id: int) -> None:
    """Keep rejected records of one batch: ``source, position, line, reason``.

    For files ``source`` is the file and ``position`` the line number; for topics they are
    ``<topic>:<partition>`` and the offset. Read them back with ``read(spark, store,
    "quarantine/<kind>")``.
    """
    write_batch(df, store, f"quarantine/{kind}", writer, batch_id)
