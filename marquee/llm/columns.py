"""Keeping a caller's columns apart from the ones an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(frame: DataFrame, **working: Column) -> DataFrame:
    """The row as one struct column ``row`` beside the given working columns.

    An operator can then name its working columns freely, whatever columns the caller has.
    """
    row = F.struct(*[F.col(quoted(c)) for c in frame.columns]).alias("row")
    return frame.select(row, *[column.alias(name) for name, column in working.items()])


def unpacked(frame: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The caller's columns in their order, then the results that have other names.

    A result named like a caller's column takes its place.
    """
    done = frame.select("row", *[column.alias(f"result{i}")
                                 for i, column in enumerate(results.values())])
    place = {name.lower(): f"result{i}" for i, name in enumerate(results)}
    old = [(F.col(place.pop(c.lower())) if c.lower() in place else F.col("row")[c]).alias(c)
           for c in columns]
    return done.select(*old, *[F.col(place[name.lower()]).alias(name) for name in results
                               if name.lower() in place])


def rows_where(frame: DataFrame, condition: Column) -> DataFrame:
    """The rows for which a condition on computed columns holds.

    A plain filter is pushed below the projection that computes them, with copies of their
    expressions, which would then run again, even once for each element inside a higher-order
    function. It is not pushed past a column such as the partition's number.
    """
    columns = [F.col(quoted(c)) for c in frame.columns]
    once = frame.select("*", F.spark_partition_id().alias("(partition)"))
    return once.where(condition & (F.col("(partition)") >= 0)).select(*columns)
