"""Readers for the project's tables, kept as one Parquet dataset per table under a root path.

Each reader returns the table with its stored column names and types; the canonical shapes
(camel-case ``userId`` / ``movieId``) are produced by ``operators.records``. Reading through
these functions keeps projections and filters visible to Catalyst, so only the columns a job
uses are scanned and predicates reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "stored_ratings", "stored_movies", "movie_catalog", "rating_lines", "movie_lines",
    "topic_messages", "user_factors", "movie_factors", "rec_requests",
    "saved_models", "saved_user_factors", "saved_movie_factors",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings as ingestion stores them: ``id, user_id, movie_id, rating, timestamp``."""
    return read_table(spark, root, "stored_ratings")


def stored_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies as ingestion stores them: ``id, movie_id, title, genres``."""
    return read_table(spark, root, "stored_movies")


def movie_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The movies file read with its schema, as canonical ``movieId int, title, genres``."""
    df = read_table(spark, root, "movie_catalog")
    return df.select(F.col("movie_id").cast("int").alias("movieId"), "title", "genres")


def rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines of the ratings CSV files: ``source, line_no, line``."""
    return read_table(spark, root, "rating_lines")


def movie_lines(spark: SparkSession, root: str) -> DataFrame:
    """Physical lines of the movies CSV files: ``source, line_no, line``."""
    return read_table(spark, root, "movie_lines")


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records of both topics, in the layout of Spark's Kafka source."""
    return read_table(spark, root, "topic_messages")


def rec_requests(spark: SparkSession, root: str) -> DataFrame:
    """Recommendation requests: ``request_id, user_id, requested_at``."""
    return read_table(spark, root, "rec_requests")


def register_views(ratings: DataFrame, movies: DataFrame, prefix: str = "") -> None:
    """Expose canonical ratings and movies to Spark SQL as ``<prefix>ratings`` / ``<prefix>movies``."""
    ratings.createOrReplaceTempView(f"{prefix}ratings")
    movies.createOrReplaceTempView(f"{prefix}movies")
