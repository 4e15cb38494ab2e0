"""Exploratory reports over the stored ratings and the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.operators import analytics as A
from marquee.operators import records as rec
from marquee.sources import tables as tbl


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return rec.ratings_from_store(tbl.stored_ratings(spark, root))


# Check SQL (DuckDB, tables as views under their names) for the audience report.
MOVIE_RATING_REPORT_SQL = """
SELECT r.movie_id AS movieId, c.title, max(r.rating) AS maxr, min(r.rating) AS minr,
       count(DISTINCT r.user_id) AS cntu
FROM stored_ratings r JOIN movie_catalog c ON c.movie_id = r.movie_id
GROUP BY r.movie_id, c.title
ORDER BY cntu DESC, movieId
"""


def movie_rating_report(spark: SparkSession, root: str) -> DataFrame:
    """Rated catalogue movies: title, highest and lowest rating, distinct raters; largest first."""
    return A.movie_rating_report(_ratings(spark, root), tbl.movie_catalog(spark, root))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id AS movieId, max(rating) AS maxr, min(rating) AS minr, count(DISTINCT user_id) AS cntu
FROM stored_ratings GROUP BY movie_id
"""


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per rated movie (catalogued or not): highest, lowest rating and distinct raters."""
    return A.movie_rating_stats(_ratings(spark, root))


MOVIES_BY_AUDIENCE_SQL = """
SELECT row_number() OVER (ORDER BY cntu DESC, movieId) AS position, movieId, maxr, minr, cntu
FROM (SELECT movie_id AS movieId, max(rating) AS maxr, min(rating) AS minr,
             count(DISTINCT user_id) AS cntu
      FROM stored_ratings GROUP BY movie_id)
"""


def movies_by_audience(spark: SparkSession, root: str) -> DataFrame:
    """Every rated movie numbered by audience: position 1 has the most distinct raters."""
    return A.movies_by_audience(_ratings(spark, root))


USER_ACTIVITY_SQL = "SELECT user_id AS userId, count(*) AS cnt FROM stored_ratings GROUP BY user_id"


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per user, repeats included."""
    return A.user_activity(_ratings(spark, root))


MOST_ACTIVE_USERS_SQL = """
SELECT user_id AS userId, count(*) AS cnt FROM stored_ratings GROUP BY user_id
ORDER BY cnt DESC, userId LIMIT 10
"""


def most_active_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with most rating rows."""
    return A.most_active_users(_ratings(spark, root), 10)


USER_HIGH_RATINGS_SQL = """
SELECT user_id AS userId, movie_id AS movieId, rating, timestamp FROM stored_ratings
WHERE user_id = 68 AND rating > 4.0 AND (isfinite(rating) OR isinf(rating))
"""


def user_high_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The example user's ratings above 4."""
    return A.user_high_ratings(_ratings(spark, root), schemas.EXAMPLE_USER, schemas.LIKED_ABOVE)


USER_FAVORITES_SQL = """
SELECT r.user_id AS userId, r.movie_id AS movieId, r.rating, c.title
FROM stored_ratings r JOIN movie_catalog c ON c.movie_id = r.movie_id
WHERE r.user_id = 68 AND r.rating > 4.0 AND (isfinite(r.rating) OR isinf(r.rating))
"""


def user_favorites(spark: SparkSession, root: str) -> DataFrame:
    """The example user's ratings above 4 with catalogue titles."""
    return A.user_favorites(_ratings(spark, root), tbl.movie_catalog(spark, root),
                            schemas.EXAMPLE_USER, schemas.LIKED_ABOVE)


DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM stored_ratings) AS numRatings,
       (SELECT count(DISTINCT user_id) FROM stored_ratings) AS numUsers,
       (SELECT count(DISTINCT movie_id) FROM movie_catalog) AS numMovies
"""


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row: ratings, distinct raters and distinct catalogue movies."""
    return A.dataset_summary(_ratings(spark, root), tbl.movie_catalog(spark, root))


TABLE_COUNTS_SQL = """
SELECT 'ratings' AS name, count(*) AS rows FROM stored_ratings
UNION ALL SELECT 'movies', count(*) FROM stored_movies
"""


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the stored ratings and stored movies tables."""
    return A.table_counts(tbl.stored_ratings(spark, root), tbl.stored_movies(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Twenty stored ratings rows for a quick look."""
    return A.preview(tbl.stored_ratings(spark, root), 20)


def approx_movie_audience(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct raters per movie (HyperLogLog++)."""
    return A.approx_movie_audience(_ratings(spark, root))


def approx_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact rating count with approximate distinct raters and catalogue movies."""
    return A.approx_dataset_summary(_ratings(spark, root), tbl.movie_catalog(spark, root))


def approx_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact user count with approximate 50th, 90th and 99th percentile of ratings per user."""
    return A.approx_activity_quantiles(_ratings(spark, root))


DUPLICATE_STORED_MOVIES_SQL = """
SELECT movie_id AS movieId, count(*) AS copies, count(DISTINCT (title, genres)) AS versions
FROM stored_movies GROUP BY movie_id HAVING count(*) >= 2
"""


def duplicate_stored_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies stored more than once, with copies and differing versions."""
    return A.duplicate_stored_movies(tbl.stored_movies(spark, root))


DUPLICATE_RATING_RECORDS_SQL = """
SELECT user_id AS userId, movie_id AS movieId, rating, timestamp, count(*) AS copies
FROM stored_ratings GROUP BY user_id, movie_id, rating, timestamp HAVING count(*) >= 2
"""


def duplicate_rating_records(spark: SparkSession, root: str) -> DataFrame:
    """Rating records stored more than once under different ids."""
    return A.duplicate_rating_records(_ratings(spark, root))


RERATED_PAIRS_SQL = """
WITH per_time AS (
  SELECT user_id, movie_id, timestamp, max(rating) AS r
  FROM stored_ratings GROUP BY user_id, movie_id, timestamp)
SELECT user_id AS userId, movie_id AS movieId, count(*) AS times,
       arg_min(r, timestamp) AS first_rating, arg_max(r, timestamp) AS latest_rating
FROM per_time GROUP BY user_id, movie_id HAVING count(*) >= 2
"""


def rerated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs rated at several times, with the first and the latest rating."""
    return A.rerated_pairs(_ratings(spark, root))


GENRE_AUDIENCE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movie_catalog)
SELECT g.genre, count(*) AS ratings, count(DISTINCT r.user_id) AS raters, count(DISTINCT r.movie_id) AS movies
FROM stored_ratings r JOIN g ON g.movie_id = r.movie_id
GROUP BY g.genre
"""


def genre_audience(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, distinct raters and rated movies per catalogue genre."""
    return A.genre_audience(_ratings(spark, root), tbl.movie_catalog(spark, root))


# Over the views ``ratings`` and ``movies``.
KNOWN_TO_ONE_VIEW = """
SELECT CAST(coalesce(m.movieId, r.movieId) AS BIGINT) AS movieId,
       CASE WHEN r.movieId IS NULL THEN 'unrated' ELSE 'unlisted' END AS side,
       coalesce(r.n, 0) AS ratings, m.title AS title
FROM movies m FULL OUTER JOIN (SELECT movieId, count(*) AS n FROM ratings GROUP BY movieId) r
  ON m.movieId = r.movieId
WHERE m.movieId IS NULL OR r.movieId IS NULL
"""

SQL_OVER_VIEWS_SQL = f"""
WITH ratings AS (SELECT movie_id AS movieId FROM stored_ratings),
     movies AS (SELECT movie_id AS movieId, title FROM movie_catalog)
{KNOWN_TO_ONE_VIEW}
"""


def sql_over_views(spark: SparkSession, root: str, query: str = KNOWN_TO_ONE_VIEW) -> DataFrame:
    """Answer an analyst's SQL over the views ``ratings`` and ``movies``.

    By default: the movies that only one of the two knows, unrated or missing from the catalogue.
    """
    tbl.register_views(_ratings(spark, root), tbl.movie_catalog(spark, root))
    return spark.sql(query)


RATER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(timestamp * 1000000))::DATE AS month
                FROM stored_ratings),
started AS (SELECT user_id, min(month) AS start_month FROM active GROUP BY user_id),
sizes AS (SELECT start_month, count(*) AS starters FROM started GROUP BY start_month)
SELECT start_month, date_diff('month', start_month, month)::INT AS months_since, starters, count(*) AS active,
       count(*) / starters AS share
FROM active JOIN started USING (user_id) JOIN sizes USING (start_month) GROUP BY start_month, month, starters
"""


def rater_retention(spark: SparkSession, root: str) -> DataFrame:
    """For the users who began in each month, how many still rate in later ones."""
    return A.rater_retention(rec.ratings_from_store(tbl.stored_ratings(spark, root)))
