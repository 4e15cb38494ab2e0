"""A factor model as two DataFrames: one float vector per user and one per movie.

The prediction for (user, movie) is the float dot product of their vectors. Keeping the
model as plain factor tables (rather than a fitted estimator object) lets scoring and top-k
jobs choose their own join and blocking strategy, and lets any fitted ALS model, a stored
model version or a pair of factor tables be used the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FactorModel:
    """``users`` and ``movies`` have ``id int, features array<float>``; vectors have ``rank`` floats."""

    users: DataFrame
    movies: DataFrame
    rank: int

    def cached(self) -> "FactorModel":
        """The model with both factor tables kept by the executors once first read.

        Streaming queries use this to load a model once at start instead of re-reading it in
        every micro-batch; call ``release`` when the query ends. Stored model versions never
        change, so a cache block lost with an executor is rebuilt from the same files.
        """
        level = StorageLevel.MEMORY_AND_DISK
        return FactorModel(self.users.persist(level), self.movies.persist(level), self.rank)

    def release(self) -> None:
        """Drop the cached factor tables of a model made by ``cached``."""
        self.users.unpersist()
        self.movies.unpersist()

    def factor_rows(self) -> DataFrame:
        """Both factor tables as ``kind, id bigint, features``; kind is 'user' or 'movie'."""
        users = self.users.select(F.lit("user").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
        movies = self.movies.select(F.lit("movie").alias("kind"), F.col("id").cast("bigint").alias("id"),
                                    "features")
        return users.unionByName(movies)


def _factors(df: DataFrame) -> DataFrame:
    return df.select(F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features"))


def from_tables(users: DataFrame, movies: DataFrame, rank: int | None = None) -> FactorModel:
    """A model from factor tables (``id``, ``features``); the rank is read from one row if not given."""
    users, movies = _factors(users), _factors(movies)
    if rank is None:
        first = users.select(F.size("features")).limit(1).collect()
        if not first:
            first = movies.select(F.size("features")).limit(1).collect()
        rank = int(first[0][0]) if first else 0
    return FactorModel(users, movies, rank)


def from_als(model) -> FactorModel:
    """The factor tables of a fitted ``pyspark.ml.recommendation.ALSModel``."""
    return FactorModel(_factors(model.userFactors), _factors(model.itemFactors), int(model.rank))
