"""Scoring ratings with a factor model, the seeded split and error measures.

Scoring is two dimension joins (ratings to user factors, then to movie factors) followed by
an unrolled float dot product. Both joins go through ``join_dimension``: a factor table is
broadcast only after its size is checked, and otherwise the shuffle join salts hot ids such
as a shared guest account or a blockbuster movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.split import is_train, train_fraction_threshold
from marquee.functions.vectors import dot
from marquee.models.factors import FactorModel
from marquee.operators.joins import join_dimension
from marquee.operators.ordering import attach_row


def factor_row_bytes(rank: int) -> int:
    """Approximate in-memory bytes of one factor row (id, array header, floats)."""
    return 4 * rank + 48


def with_factors(ratings: DataFrame, model: FactorModel, how: str = "left") -> DataFrame:
    """``ratings`` with the user's factors ``_uf`` and the movie's factors ``_mf`` attached."""
    size = factor_row_bytes(model.rank)
    users = model.users.select(F.col("id").alias("_uid"), F.col("features").alias("_uf"))
    movies = model.movies.select(F.col("id").alias("_mid"), F.col("features").alias("_mf"))
    joined = join_dimension(ratings, users, "userId", "_uid", how, row_bytes=size)
    joined = join_dimension(joined, movies, "movieId", "_mid", how, row_bytes=size, keys_from=ratings)
    return joined.drop("_uid", "_mid")


def predict(ratings: DataFrame, model: FactorModel, cold_start: str = "drop") -> DataFrame:
    """``ratings`` plus ``prediction`` (float, not clipped to the rating scale).

    ``cold_start="drop"`` leaves out rows whose user or movie the model lacks; ``"nan"`` keeps
    them with a NaN prediction.
    """
    if cold_start not in ("drop", "nan"):
        raise ValueError(f"cold_start must be 'drop' or 'nan', not {cold_start!r}")
    how = "inner" if cold_start == "drop" else "left"
    scored = with_factors(ratings, model, how)
    prediction = F.coalesce(dot(F.col("_uf"), F.col("_mf"), model.rank), F.lit(float("nan")).cast("float"))
    return scored.select(*ratings.columns, prediction.alias("prediction"))


def finite_rating() -> F.Column:
    return ~F.isnan("rating") & (F.abs(F.col("rating")) != F.lit(float("inf")))


def split_ratings(ratings: DataFrame, method: str = "hash", train: float = 0.8, seed: int = 12345) -> DataFrame:
    """Every row with ``is_train``.

    ``method="hash"`` (default) uses the seeded hash of the (user, movie) pair: repeats of a
    pair stay on one side and the split is the same on any cluster. ``"random"`` draws a
    seeded uniform number per row, like ``randomSplit``; it depends on the partitioning.
    """
    if method == "hash":
        return ratings.withColumn("is_train", is_train(
            F.col("userId"), F.col("movieId"), seed, train_fraction_threshold(train)))
    if method == "random":
        return ratings.withColumn("is_train", F.rand(seed) < F.lit(train))
    raise ValueError(f"method must be 'hash' or 'random', not {method!r}")


def train_side(ratings: DataFrame) -> DataFrame:
    return ratings.where(is_train(F.col("userId"), F.col("movieId")))


def test_side(ratings: DataFrame) -> DataFrame:
    return ratings.where(~is_train(F.col("userId"), F.col("movieId")))


def split_sizes(ratings: DataFrame) -> DataFrame:
    """One row: ``train_rows`` and ``test_rows`` of the seeded split."""
    flag = is_train(F.col("userId"), F.col("movieId"))
    return ratings.agg(F.count_if(flag).alias("train_rows"), F.count_if(~flag).alias("test_rows"))


def pair_predictions(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Finite-rated rows the model can score: ``userId, movieId, rating, prediction``.

    Each rating row gets exactly one prediction, so a pair rated n times gives n rows.
    """
    scored = predict(ratings.where(finite_rating()), model, "drop")
    return scored.select("userId", "movieId", "rating", "prediction")


def rmse(pairs: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``rmse`` in double (null when there are no rows)."""
    err = F.col("prediction").cast("double") - F.col("rating")
    return pairs.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def cold_start_report(test: DataFrame, model: FactorModel) -> DataFrame:
    """How many rows the model cannot score because the user or the movie is unknown."""
    users = model.users.select(F.col("id").alias("_uid"), F.lit(True).alias("_u"))
    movies = model.movies.select(F.col("id").alias("_mid"), F.lit(True).alias("_m"))
    joined = join_dimension(test, users, "userId", "_uid", "left", row_bytes=24)
    joined = join_dimension(joined, movies, "movieId", "_mid", "left", row_bytes=24, keys_from=test)
    u, m = F.col("_u").isNotNull(), F.col("_m").isNotNull()
    return joined.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(~u).alias("cold_user_rows"),
                      F.count_if(~m).alias("cold_movie_rows"), F.count_if(u & m).alias("scored_rows"))


def holdout_evaluation(model: FactorModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: ``scored_rows``, model ``rmse`` and ``baseline_rmse`` of the mean training rating.

    Only finite ratings count; scored rows are test rows whose user and movie both have factors.
    """
    mean = train.where(finite_rating()).agg(F.avg("rating").alias("_mean"))
    pairs = pair_predictions(test, model)
    err = F.col("prediction").cast("double") - F.col("rating")
    base = F.col("_mean") - F.col("rating")
    with_mean = attach_row(pairs, mean)
    return with_mean.agg(F.count(F.lit(1)).alias("scored_rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
                         F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
