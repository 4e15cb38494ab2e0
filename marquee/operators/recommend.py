"""Top-k recommendations from a factor model: movies for users and users for movies.

Entry points rank by the float dot product, best first, ties by the smaller id, and do not clip
scores. Unless their name says otherwise, they do not exclude movies a user has already rated, and
unknown ids simply get no rows. The ranking itself is ``operators.topk.top_k``, an exact blocked search that never turns the
user x movie grid into rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.models.factors import FactorModel
from marquee.operators.joins import join_dimension
from marquee.operators.ordering import one_row_side_by_side, with_position
from marquee.operators.scoring import factor_row_bytes, finite_rating
from marquee.operators.topk import top_k

USER_RECS = "userId int, rank int, movieId int, score float"
MOVIE_RECS = "movieId int, rank int, userId int, score float"


def _movies_for(queries: DataFrame, model: FactorModel, k: int) -> DataFrame:
    recs = top_k(queries, model.movies, k, model.rank)
    return recs.select(F.col("qid").alias("userId"), "rank", F.col("cid").alias("movieId"), "score")


def _users_for(queries: DataFrame, model: FactorModel, k: int) -> DataFrame:
    recs = top_k(queries, model.users, k, model.rank)
    return recs.select(F.col("qid").alias("movieId"), "rank", F.col("cid").alias("userId"), "score")


def _known(factors: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    wanted = ids.select(F.col(column).cast("int").alias("id")).where(F.col("id").isNotNull()).distinct()
    return factors.join(wanted, "id", "left_semi")


def recommend_for_users(model: FactorModel, users: DataFrame, k: int = 5, column: str = "userId") -> DataFrame:
    """Top-k movies for the distinct users listed in ``users[column]`` that the model knows."""
    return _movies_for(_known(model.users, users, column), model, k)


def recommend_for_all_users(model: FactorModel, k: int = 5) -> DataFrame:
    """Top-k movies for every user of the model: ``userId, rank, movieId, score``."""
    return _movies_for(model.users, model, k)


def recommend_for_all_movies(model: FactorModel, k: int = 5) -> DataFrame:
    """Top-k users for every movie of the model: ``movieId, rank, userId, score``."""
    return _users_for(model.movies, model, k)


def recommend_for_movies(model: FactorModel, movies: DataFrame, k: int = 5, column: str = "movieId") -> DataFrame:
    """Top-k users for the distinct movies in ``movies[column]`` that the model knows."""
    return _users_for(_known(model.movies, movies, column), model, k)


def rated_movies(ratings: DataFrame) -> DataFrame:
    """One row per rater: ``id`` and ``skip``, the movies that they have rated."""
    # Repeated ratings go before the lists are made, so a busy account sends each movie once a task.
    return ratings.groupBy(F.col("userId").alias("id")).agg(F.collect_set("movieId").alias("skip"))


def recommend_unseen(ratings: DataFrame, model: FactorModel, k: int = 10) -> DataFrame:
    """Top-k of the model's movies that each rater has not rated: ``userId, rank, movieId, score, source``.

    Raters that the model knows get its best movies (``source`` is ``model``), others those rated
    by the most users (``popular``), with their number as score. ``ratings`` has ``userId`` and
    ``movieId``; a movie with any rating of a user counts as seen.
    """
    seen = rated_movies(ratings).checkpoint()
    known = top_k(seen.join(model.users, "id"), model.movies, k, model.rank).select(
        F.col("qid").alias("userId"), "rank", F.col("cid").alias("movieId"), "score", F.lit("model").alias("source"))

    audience = seen.select(F.explode("skip").alias("id")).groupBy("id").count()
    watched = model.movies.select("id").join(audience, "id", "left").select(
        F.col("id").alias("_movie"), F.coalesce("count", F.lit(0)).alias("_users"))
    chart = with_position(watched, [F.desc("_users"), F.asc("_movie")], "_place")
    # The first k free places of a rater lie among the first k + n, n being the places of their movies.
    others = seen.join(model.users, "id", "left_anti")
    rated = others.select(F.col("id").alias("userId"), F.explode("skip").alias("movieId"))
    places = join_dimension(rated, chart, "movieId", "_movie", "left", row_bytes=32).groupBy("userId").agg(
        F.collect_set("_place").alias("taken"))
    free = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.size("taken") + F.lit(k).cast("bigint")), "taken")
    listed = places.select("userId", F.posexplode(F.slice(free, 1, k)).alias("_at", "_free"))
    popular = join_dimension(listed, chart, "_free", "_place", "inner", row_bytes=32).select(
        "userId", (F.col("_at") + 1).alias("rank"), F.col("_movie").alias("movieId"),
        F.col("_users").cast("float").alias("score"), F.lit("popular").alias("source"))
    return known.unionByName(popular)


def taste_vectors(ratings: DataFrame, model: FactorModel, regularisation: float = 0.01) -> DataFrame:
    """A factor vector (``id``, ``features`` array<double>) for each user, from their ratings alone.

    It is the one that would fit the user's ratings best if the movies' factors were final: the same
    regularised least squares that training solves. Their sums are aggregated before the shuffle, so
    a user of any number of ratings sends one row a task; the small systems are solved in batches.
    Ratings that are not finite, or of movies that the model lacks, don't count.
    """
    rank = model.rank
    movies = model.movies.select(F.col("id").alias("_mid"), F.col("features").cast("array<double>").alias("_v"))
    rated = join_dimension(ratings.where(finite_rating()), movies, "movieId", "_mid",
                           row_bytes=2 * factor_row_bytes(rank))
    v = [F.col("_v")[i] for i in range(rank)]
    squares = [F.sum(v[i] * v[j]) for i in range(rank) for j in range(i, rank)]
    sums = rated.groupBy("userId").agg(F.count("*").alias("n"), F.array(*squares).alias("squares"),
                                       F.array(*[F.sum(x * F.col("rating")) for x in v]).alias("products"))
    upper = np.triu_indices(rank)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                matrix = np.zeros((len(batch), rank, rank))
                matrix[:, upper[0], upper[1]] = np.stack(batch["squares"])
                matrix[:, upper[1], upper[0]] = matrix[:, upper[0], upper[1]]
                matrix += np.eye(rank) * regularisation * batch["n"].to_numpy()[:, None, None]
                found = np.linalg.solve(matrix, np.stack(batch["products"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"id": batch["userId"], "features": list(found)})

    return sums.mapInPandas(solve, "id int, features array<double>")


def recommend_to_new_raters(ratings: DataFrame, model: FactorModel, k: int = 5,
                            regularisation: float = 0.01) -> DataFrame:
    """Top-k movies for the raters that the model lacks: ``userId, rank, movieId, score`` (double).

    Their taste is computed from the ratings they have given; the model stays as it is. Raters without a
    finite rating of a movie that the model knows get no rows.
    """
    users = model.users.select(F.col("id").alias("_uid"))
    new = join_dimension(ratings, users, "userId", "_uid", "left", row_bytes=24).where("_uid IS NULL").drop("_uid")
    return _movies_for(taste_vectors(new, model, regularisation).checkpoint(), model, k)


def similar_movies(model: FactorModel, k: int = 5) -> DataFrame:
    """For each movie the k others with the smallest angle between their vectors.

    Returns ``movieId, rank, similarMovieId, similarity``, the cosine in double. Movies with a vector of
    zeros have no direction; they get no list and are in none.
    """
    doubles = F.col("features").cast("array<double>")
    length = F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * x))
    directions = model.movies.select("id", doubles.alias("features"), length.alias("_length")).where(
        "_length > 0").select("id", F.transform("features", lambda x: x / F.col("_length")).alias("features"))
    found = top_k(directions.withColumn("skip", F.array("id")), directions, k, model.rank)
    return found.select(F.col("qid").alias("movieId"), "rank", F.col("cid").alias("similarMovieId"),
                        F.col("score").alias("similarity"))


def ranking_quality(train: DataFrame, test: DataFrame, model: FactorModel, k: int = 5,
                    liked_above: float = 4.0) -> DataFrame:
    """How many of the movies that users liked in ``test`` are in their top-k lists: one row.

    ``users`` are those that the model knows with a test rating above ``liked_above``, ``hits`` their liked
    movies in the lists. ``precision`` is the mean of hits / k, ``recall`` that of hits / liked movies, both
    null without users. Lists leave out movies that the user has rated in ``train``.
    """
    liked = (test.where((F.col("rating") > liked_above) & ~F.isnan("rating"))
             .groupBy(F.col("userId").alias("id")).agg(F.collect_set("movieId").alias("liked")))
    judged = (model.users.join(liked, "id").join(rated_movies(train), "id", "left")
              .withColumn("skip", F.coalesce("skip", F.array().cast("array<int>"))).checkpoint())
    lists = top_k(judged.select("id", "features", "skip"), model.movies, k, model.rank).groupBy(
        F.col("qid").alias("id")).agg(F.collect_set("cid").alias("listed"))
    hits = judged.join(lists, "id", "left").select(
        F.coalesce(F.size(F.array_intersect("liked", "listed")), F.lit(0)).alias("hits"),
        F.size("liked").alias("liked"))
    return hits.agg(F.count("*").alias("users"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"),
                    F.avg(F.col("hits") / k).alias("precision"), F.avg(F.col("hits") / F.col("liked")).alias("recall"))


def answer_requests(requests: DataFrame, model: FactorModel | None, k: int = 10) -> DataFrame:
    """Answer every request (``request_id, user_id``) with the user's top-k movies.

    Each distinct requesting user is ranked once; the lists are packed one row per user and
    joined back to the requests with the skew-guarded dimension join (a popular account may
    send a large share of all requests), then unpacked. Requests of unknown users get no rows.
    With no model the result is empty, with the same columns.
    """
    schema = "request_id bigint, userId int, rank int, movieId int, score float"
    spark = requests.sparkSession
    if model is None:
        return spark.createDataFrame([], schema)
    recs = recommend_for_users(model, requests, k, column="user_id")
    packed = recs.groupBy(F.col("userId").alias("_uid")).agg(
        F.collect_list(F.struct("rank", "movieId", "score")).alias("_recs"))
    asked = requests.select("request_id", F.col("user_id").cast("int").alias("userId"))
    # One packed row per distinct requesting user at most: a cheap bound for the size check.
    users = asked.select("userId").distinct().count()
    joined = join_dimension(asked, packed, "userId", "_uid", "inner", row_bytes=16 * k + 32, dim_rows=users)
    return joined.select("request_id", "userId", F.explode("_recs").alias("r")).select(
        "request_id", "userId", "r.rank", "r.movieId", "r.score")


def uptake(requests: DataFrame, ratings: DataFrame, model: FactorModel, k: int = 10, days: int = 30,
           liked_above: float = 4.0) -> DataFrame:
    """For each place in the lists, how often users rated the movie in the ``days`` after their request.

    ``requests`` has ``user_id, requested_at``, ``ratings`` the canonical columns with ``timestamp`` in seconds.
    Returns ``rank, requests, taken, liked``: the requests whose list reaches the rank, those followed by a
    rating of the movie there, and by one above ``liked_above``. Each request counts by itself.

    Time is cut into spans as long as the wait. What a request waits for lies in its own span or the next,
    so the last rating of the one and the first of the other decide, however many ratings there are.
    """
    wait = days * 86_400_000_000
    asked = requests.select(F.col("user_id").cast("int").alias("userId"), F.unix_micros("requested_at").alias("_at"))
    lists = recommend_for_users(model, requests, k, "user_id").groupBy(F.col("userId").alias("_uid")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "movieId"))), lambda x: x["movieId"]).alias("_list"))
    lists = lists.checkpoint()
    per_user = asked.groupBy("userId").count().join(lists, F.col("userId") == F.col("_uid"))
    totals = per_user.select("count", F.posexplode("_list").alias("_place", "_movie")).groupBy(
        (F.col("_place") + 1).alias("rank")).agg(F.sum("count").alias("requests"))

    rated = join_dimension(ratings.select("userId", "movieId", "rating", "timestamp"), lists, "userId", "_uid",
                           row_bytes=4 * k + 32).withColumn("rank", F.array_position("_list", F.col("movieId")))
    moment = F.col("timestamp") * 1_000_000
    span = F.floor(moment / F.lit(wait))
    likes = (F.col("rating") > liked_above) & ~F.isnan("rating")
    sides = F.array(F.struct(span.alias("span"), moment.alias("last"), F.lit(None).cast("bigint").alias("next")),
                    F.struct((span - 1).alias("span"), F.lit(None).cast("bigint").alias("last"), moment.alias("next")))
    spans = rated.where("rank > 0").select("userId", "rank", likes.alias("likes"), F.inline(sides)).groupBy(
        "userId", "span", "rank").agg(
        F.max("last").alias("last"), F.min("next").alias("next"),
        F.max(F.when(F.col("likes"), F.col("last"))).alias("last_liked"),
        F.min(F.when(F.col("likes"), F.col("next"))).alias("next_liked"))
    key = F.concat_ws(":", "userId", "span")
    waiting = spans.groupBy(key.alias("_span")).agg(
        F.collect_list(F.struct("rank", "last", "next", "last_liked", "next_liked")).alias("_ratings")).checkpoint()
    met = join_dimension(asked.withColumn("span", F.floor(F.col("_at") / F.lit(wait))).select("_at", key.alias("_key")),
                         waiting, "_key", "_span", row_bytes=48 * k + 48).select("_at", F.inline("_ratings"))

    def follows(last: str, following: str) -> Column:
        return F.coalesce(F.col(last) > F.col("_at"), F.lit(False)) | F.coalesce(
            F.col(following) <= F.col("_at") + wait, F.lit(False))

    hits = met.groupBy("rank").agg(F.count_if(follows("last", "next")).alias("taken"),
                                   F.count_if(follows("last_liked", "next_liked")).alias("liked"))
    return totals.join(hits, "rank", "left").select(
        "rank", "requests", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("taken", "liked")])


def with_titles(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendation rows with the catalogue ``title`` and ``genres`` (null when unknown)."""
    catalog = movies.select(F.col("movieId").alias("_mid"), "title", "genres")
    joined = join_dimension(recs, catalog, "movieId", "_mid", "left", row_bytes=160, fact_is_costly=True)
    return joined.drop("_mid")


def coverage(recs: DataFrame, model: FactorModel) -> DataFrame:
    """Users with lists, distinct recommended movies, catalogue size and their ratio."""
    seen = recs.agg(F.count_distinct("userId").alias("users"), F.count_distinct("movieId").alias("movies"))
    size = model.movies.agg(F.count(F.lit(1)).alias("catalogue"))
    both = one_row_side_by_side(seen, size)
    return both.select("users", "movies", "catalogue",
                       (F.col("movies").cast("double") / F.col("catalogue")).alias("share"))


def list_drift(before: DataFrame, after: DataFrame, k: int) -> DataFrame:
    """How much two sets of top-k movie lists differ, over users present in both.

    ``before`` and ``after`` have ``userId, movieId`` (one row per list entry). One row:
    ``users`` compared, ``mean_overlap`` (shared movies / k, averaged over users) and
    ``changed_users`` whose lists are not the same set.
    """
    def lists(recs: DataFrame, name: str) -> DataFrame:
        return recs.groupBy("userId").agg(F.collect_set("movieId").alias(name))

    per_user = lists(before, "_old").join(lists(after, "_new"), "userId").select(
        F.size(F.array_intersect("_old", "_new")).alias("_shared"))
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg(F.col("_shared") / F.lit(k)).alias("mean_overlap"),
        F.count_if(F.col("_shared") < F.lit(k)).alias("changed_users"),
    )
