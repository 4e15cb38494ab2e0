"""Raw CSV files as rows of ``source, line_no, line``, in batch or as a stream.

``source`` is the file's path relative to the watched folder and ``line_no`` the 1-based number of the
physical line. LF ends a line; its text keeps a trailing CR, as the record rules expect. Large files are
read in blocks by many tasks, so no task sees a whole file. Lines are therefore counted per block first,
which tells where the numbers of each block start. A stream takes files ``max_files_per_trigger``
at a time and its checkpoint records which files are done, so a restart re-reads none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _folder_pattern(folder: str) -> str:
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", folder.rstrip("/"))
    return re.escape(bare) + "/(.*)$"


def _relative_source(folder: str) -> Column:
    path = F.col("_metadata.file_path")
    relative = F.regexp_extract(path, _folder_pattern(folder), 1)
    return F.when(relative != F.lit(""), relative).otherwise(path)


def _lines_in_blocks(reader, folder: str) -> DataFrame:
    """Lines as ``source, block, line``; ``block`` is where the part of the file begins that a task reads."""
    text = reader.format("text").option("recursiveFileLookup", True).option("lineSep", "\n").load(folder)
    return text.select(_relative_source(folder).alias("source"), F.col("_metadata.file_block_start").alias("block"),
                       F.col("value").alias("line"))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """``source, line_no, line`` from the rows of ``stream_lines`` in one micro-batch.

    The lines of a block are read by one task on end, so their row numbers grow by one. Spark pushes no
    filter below such numbers; both uses of the rows therefore read the same blocks in the same tasks.
    What is broadcast has one row per file or block of a file.
    """
    lines = lines.withColumn("_row", F.monotonically_increasing_id())
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("source", "block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    starts = blocks.select("source", "block", (
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(F.broadcast(starts), ["source", "block"]).select(
        "source", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` (recursively): ``source, line_no, line``."""
    return with_line_numbers(_lines_in_blocks(spark.read, folder))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files arriving under ``folder``, as a stream of ``source, block, line``.

    A stream cannot count the lines of a block before it gives them out. Where numbers are needed,
    ``with_line_numbers`` adds them to each micro-batch.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_in_blocks(reader, folder)


def read_ratings_csv(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """Batch-load the ratings CSV files under ``folder``: ``source, line_no`` and typed fields."""
    from marquee.operators.records import read_ratings_lines
    return read_ratings_lines(read_lines(spark, folder), on_error)


def read_movies_csv(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    """Batch-load the movies CSV files under ``folder``: ``source, line_no`` and typed fields."""
    from marquee.operators.records import read_movies_lines
    return read_movies_lines(read_lines(spark, folder), on_error)
