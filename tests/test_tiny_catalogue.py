"""Report semantics on a hand-made catalogue, with expected values worked out by hand."""

from __future__ import annotations

import math

from marquee.models.factors import from_tables
from marquee.operators import analytics as A
from marquee.operators import scoring as S


def _frames(spark):
    # Made-up catalogue: movie 3 is never rated; movies 1 and 2 share a title.
    movies = spark.createDataFrame([(1, "Twin (1990)", "Drama"), (2, "Twin (1990)", "Comedy"),
                                    (3, "Lonely (1991)", "Drama")], "movieId int, title string, genres string")
    # Made-up ratings: movie 9 is not in the catalogue; user 68 rates movie 1 twice (4.5, 4.0);
    # users 68 and 70 are equally active.
    ratings = spark.createDataFrame([
        (68, 1, 4.5, 10), (68, 1, 4.0, 20), (68, 2, 5.0, 30),
        (69, 1, 3.0, 40), (70, 9, 4.5, 50), (70, 2, 2.0, 60), (70, 1, 1.0, 70),
    ], "userId int, movieId int, rating double, timestamp bigint")
    return ratings, movies


def test_report_keeps_rated_catalogue_movies_only(spark):
    ratings, movies = _frames(spark)
    rows = [tuple(r) for r in A.movie_rating_report(ratings, movies).collect()]
    assert rows == [(1, "Twin (1990)", 4.5, 1.0, 3), (2, "Twin (1990)", 5.0, 2.0, 2)]


def test_favourites_are_above_four_and_catalogued(spark):
    ratings, movies = _frames(spark)
    got = sorted(tuple(r) for r in A.user_favorites(ratings, movies, 68, 4.0).collect())
    assert got == [(68, 1, 4.5, "Twin (1990)"), (68, 2, 5.0, "Twin (1990)")]


def test_summary_counts_catalogue_movies_rated_or_not(spark):
    ratings, movies = _frames(spark)
    assert tuple(A.dataset_summary(ratings, movies).first()) == (7, 3, 3)


def test_most_active_ties_by_user_id(spark):
    ratings, _ = _frames(spark)
    assert [tuple(r) for r in A.most_active_users(ratings, 2).collect()] == [(68, 3), (70, 3)]


def test_repeated_pair_counts_once_per_row_in_rmse(spark):
    ratings, _ = _frames(spark)
    users = spark.createDataFrame([(68, [1.0, 1.0])], "id int, features array<float>")
    items = spark.createDataFrame([(1, [2.0, 2.0])], "id int, features array<float>")
    model = from_tables(users, items, rank=2)
    (rows, rmse), = S.rmse(S.pair_predictions(ratings, model)).collect()
    assert rows == 2 and math.isclose(rmse, math.sqrt(((4 - 4.5) ** 2 + (4 - 4.0) ** 2) / 2))


def test_wholly_cold_test_set_gives_no_rows_and_null_error(spark):
    ratings, _ = _frames(spark)
    # Made-up model that knows none of the raters.
    users = spark.createDataFrame([(999, [1.0, 1.0])], "id int, features array<float>")
    items = spark.createDataFrame([(1, [2.0, 2.0])], "id int, features array<float>")
    model = from_tables(users, items, rank=2)
    assert tuple(S.rmse(S.pair_predictions(ratings, model)).first()) == (0, None)
    (scored, rmse, base), = S.holdout_evaluation(model, ratings, ratings).collect()
    assert (scored, rmse, base) == (0, None, None)
    report = S.cold_start_report(ratings, model).first()
    assert tuple(report) == (7, 7, 3, 0)
