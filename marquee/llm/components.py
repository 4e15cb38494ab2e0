"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_components(links: DataFrame) -> DataFrame:
    """Link every node of a component to its smallest node.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. The result has a row
    (``a``, ``b``) for each node ``a`` that has a link, with the smallest node ``b`` that it
    reaches, but none for that smallest node itself.

    Alternates two rewirings until nothing changes: larger neighbours of a node move to its
    smallest neighbour, then a node and its smaller neighbours do. Each keeps the components
    and at least halves long paths, so a few rounds suffice. Minima are aggregated before the
    shuffle and joined back, so a node with very many links is not gathered in one place.
    """
    stars = (links.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (both.join(least.select("a", F.least("a", "low").alias("low")), "a")
                  .where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a")
        stars = (smaller.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", "low")).distinct().checkpoint())
    return stars


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
