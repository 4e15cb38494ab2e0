"""Tables that are replaced as a whole: readers see the old rows or the new ones, never a mixture.

Each version of a table has a folder of its own. It counts from the moment at which a small marker file
is written for it, after all its rows; that is one step on any file system, object stores included. A
reader takes the newest marked version and keeps it until it reads the table again. Nothing is deleted:
who no longer needs old versions removes their folders by the storage's own rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import fs

MARKERS = "_complete"


def current(spark: SparkSession, path: str) -> str | None:
    """The folder of the table's newest complete version, None if there is none."""
    root = path.rstrip("/")
    complete = fs.list_names(spark, f"{root}/{MARKERS}")
    return f"{root}/{complete[-1]}" if complete else None


def replace(rows: DataFrame, path: str) -> DataFrame:
    """Make ``rows`` the content of the table at ``path``; returns the new version.

    ``rows`` may be computed from the table itself. If the job fails, the old version stays. Of two jobs
    that replace a table at the same time, the one that ends last does not see the other's rows, so a
    table has one job that replaces it.
    """
    spark, root = rows.sparkSession, path.rstrip("/")
    last = current(spark, root)
    number = int(last.rpartition("/")[2].partition("-")[0]) + 1 if last else 1
    name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(f"{root}/{name}")
    fs.write_text(spark, f"{root}/{MARKERS}/{name}", "")
    return spark.read.parquet(f"{root}/{name}")


def read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the table's newest complete version; none, with ``schema``, before the first."""
    folder = current(spark, path)
    return spark.read.parquet(folder) if folder else spark.createDataFrame([], schema)
