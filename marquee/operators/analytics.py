"""Exploratory reports over ratings and the movie catalogue.

Inputs are canonical frames: ratings ``userId, movieId, rating, timestamp`` and movies
``movieId, title, genres``. Ratings are a bag: the same pair may repeat, values are not range
checked and NaN sorts above every number (Spark's ordering), so one NaN rating makes a movie's
highest rating NaN. Every aggregate is exact unless its name says ``approx``; all of them
combine partial results on the map side, so a hot user or movie never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.ordering import one_row_side_by_side, with_position

def audience_order() -> tuple:
    """Largest audience first, then ascending movie id: a total order over movies."""
    return F.desc("cntu"), F.asc("movieId")


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rated movie: ``maxr``, ``minr`` and ``cntu``, the number of distinct raters."""
    return ratings.groupBy("movieId").agg(
        F.max("rating").alias("maxr"),
        F.min("rating").alias("minr"),
        F.count_distinct("userId").alias("cntu"),
    )


def order_by_audience(stats: DataFrame) -> DataFrame:
    """Largest audience first; equal audiences by ascending movie id."""
    return stats.orderBy(*audience_order())


def movie_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated catalogue movies with title and rating statistics, largest audience first.

    Statistics are aggregated before the join, so the join sees one row per movie rather than
    one per rating. Unrated movies and ratings of unknown movies drop out; equal titles of
    different movies stay separate rows.
    """
    stats = movie_rating_stats(ratings)
    report = stats.join(movies.select("movieId", "title"), "movieId", "inner")
    return order_by_audience(report.select("movieId", "title", "maxr", "minr", "cntu"))


def movies_by_audience(ratings: DataFrame) -> DataFrame:
    """Every rated movie with its ``position`` in the audience order (1 = largest)."""
    stats = movie_rating_stats(ratings)
    return with_position(stats, audience_order())


def user_activity(ratings: DataFrame) -> DataFrame:
    """Rating rows per user (``cnt``), repeats included."""
    return ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("cnt"))


def most_active_users(ratings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most rating rows; ties by ascending user id.

    ``orderBy`` next to ``limit`` plans as a top-n per partition, not a full sort.
    """
    return user_activity(ratings).orderBy(F.desc("cnt"), F.asc("userId")).limit(n)


def user_high_ratings(ratings: DataFrame, user_id: int = schemas.EXAMPLE_USER,
                      above: float = schemas.LIKED_ABOVE) -> DataFrame:
    """One user's ratings strictly above ``above``; NaN is not above anything here."""
    cond = (F.col("userId") == F.lit(user_id)) & (F.col("rating") > F.lit(above)) & ~F.isnan("rating")
    return ratings.where(cond).select("userId", "movieId", "rating", "timestamp")


def user_favorites(ratings: DataFrame, movies: DataFrame, user_id: int = schemas.EXAMPLE_USER,
                   above: float = schemas.LIKED_ABOVE) -> DataFrame:
    """``user_high_ratings`` with catalogue titles; ratings of unknown movies drop out."""
    liked = user_high_ratings(ratings, user_id, above)
    return liked.join(movies.select("movieId", "title"), "movieId", "inner").select(
        "userId", "movieId", "rating", "title")


def dataset_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row: ``numRatings``, distinct raters ``numUsers``, distinct catalogue ``numMovies``."""
    left = ratings.agg(F.count(F.lit(1)).alias("numRatings"), F.count_distinct("userId").alias("numUsers"))
    right = movies.agg(F.count_distinct("movieId").alias("numMovies"))
    return one_row_side_by_side(left, right)


def approx_dataset_summary(ratings: DataFrame, movies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``dataset_summary`` with HyperLogLog++ distinct counts of relative error ``rsd``."""
    left = ratings.agg(F.count(F.lit(1)).alias("numRatings"),
                       F.approx_count_distinct("userId", rsd).alias("numUsers"))
    right = movies.agg(F.approx_count_distinct("movieId", rsd).alias("numMovies"))
    return one_row_side_by_side(left, right)


def approx_movie_audience(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per rated movie, a HyperLogLog++ estimate of its distinct raters (``approx_cntu``)."""
    return ratings.groupBy("movieId").agg(F.approx_count_distinct("userId", rsd).alias("approx_cntu"))


def approx_activity_quantiles(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact user count and approximate 50th, 90th and 99th percentiles of ratings per user."""
    activity = user_activity(ratings)
    q = F.percentile_approx("cnt", [0.5, 0.9, 0.99], accuracy)
    return activity.agg(F.count(F.lit(1)).alias("users"), q.alias("q")).select(
        "users", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def table_counts(stored_ratings: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """Row count of each stored table: ``name, rows``."""
    ratings = stored_ratings.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("ratings").alias("name"), "rows")
    movies = stored_movies.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("movies").alias("name"), "rows")
    return ratings.unionByName(movies)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a table for a quick look; which rows is unspecified."""
    return df.limit(n)


def duplicate_stored_movies(stored_movies: DataFrame) -> DataFrame:
    """Movie ids stored more than once: ``copies`` and distinct (title, genres) ``versions``."""
    return (stored_movies.groupBy(F.col("movie_id").alias("movieId"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("title", "genres").alias("versions"))
            .where(F.col("copies") >= 2))


def duplicate_rating_records(ratings: DataFrame) -> DataFrame:
    """Rating records whose four fields occur more than once (``copies``); NaN equals NaN."""
    return (ratings.groupBy("userId", "movieId", "rating", "timestamp")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs rated at two or more distinct times, with the first and the latest rating.

    Rows sharing a time first collapse to their largest rating (NaN highest); then each pair's
    times are unique, so ``min_by`` / ``max_by`` over time pick the first and latest rating
    exactly. Both steps are hash aggregations with map-side combining.
    """
    per_time = ratings.groupBy("userId", "movieId", "timestamp").agg(F.max("rating").alias("r"))
    pairs = per_time.groupBy("userId", "movieId").agg(
        F.count(F.lit(1)).alias("times"),
        F.min_by("r", "timestamp").alias("first_rating"),
        F.max_by("r", "timestamp").alias("latest_rating"),
    )
    return pairs.where(F.col("times") >= 2)


def genre_audience(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue genre: ``ratings`` rows, distinct ``raters`` and distinct rated ``movies``.

    Genres are the pipe-separated entries of a movie's ``genres``; a movie counts in each of
    its genres. Ratings are first reduced to one row per (movie, user) with its row count, so
    the join to the exploded catalogue (small: a few genres per movie) carries pairs rather
    than raw rows; the distinct counts then combine partial results per genre.
    """
    pairs = ratings.groupBy("movieId", "userId").agg(F.count(F.lit(1)).alias("_n"))
    genres = movies.select("movieId", F.explode(F.split("genres", "[|]")).alias("genre")).distinct()
    joined = pairs.join(genres, "movieId")
    return joined.groupBy("genre").agg(
        F.sum("_n").alias("ratings"),
        F.count_distinct("userId").alias("raters"),
        F.count_distinct("movieId").alias("movies"),
    )


def rater_retention(ratings: DataFrame) -> DataFrame:
    """How many of the users who began in a month still rate in later ones.

    One row per ``start_month`` and ``months_since`` in which some were ``active``, with the number of
    ``starters`` and the ``share`` active. Months are UTC months of the rating times. Ratings shrink to one
    row per user before anything else, so a busy account weighs no more than others.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int"))
    months = ratings.groupBy("userId").agg(F.collect_set(F.trunc(day, "month")).alias("months"))

    def number(month):
        return F.year(month) * 12 + F.month(month)

    active = months.select(F.array_min("months").alias("start_month"), F.explode("months").alias("month")).groupBy(
        "start_month", (number(F.col("month")) - number(F.col("start_month"))).alias("months_since")).agg(
        F.count("*").alias("active"))
    # Everybody is active in the month in which they start.
    starters = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("start_month"))
    return active.select("start_month", "months_since", starters.alias("starters"), "active",
                         (F.col("active") / starters).alias("share"))
