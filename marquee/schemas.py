"""Column layouts and named defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical ratings: one cell of the user x movie matrix, time in epoch seconds (UTC).
RATINGS = T.StructType([
    T.StructField("userId", T.IntegerType()),
    T.StructField("movieId", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

# Canonical movies: titles carry the year in parentheses, genres are pipe separated.
MOVIES = T.StructType([
    T.StructField("movieId", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# Stored shapes: a random UUID text record key, snake-case names.
STORED_RATINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

STORED_MOVIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("movie_id", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# Raw text files as rows: file path, 1-based physical line number, text without LF.
LINES = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Message topic records, laid out as Spark's Kafka source delivers them.
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Factor tables of a model: one length-rank float vector per id.
FACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

# Header lines of the two CSV file kinds.
RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"

# Topic names.
RATINGS_TOPIC = "ratings"
MOVIES_TOPIC = "movies"

# Defaults of the exploratory reports: the example user and the "liked" threshold.
EXAMPLE_USER = 68
LIKED_ABOVE = 4.0

# Seeded 80/20 split: md5 prefix threshold is 0.8 * 2**32 in hex.
SPLIT_SEED = 12345
SPLIT_THRESHOLD = "cccccccd"
