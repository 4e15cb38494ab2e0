"""The current movie catalogue, kept from a topic that sends new movies and corrections of old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.functions import records as R
from marquee.operators.records import evaluated_once, rows_where
from marquee.sources import versions
from marquee.sources.topic import Topics, stream_topic
from marquee.streaming.sinks import start

# The version of a movie with the greatest of these is its latest.
SENT = ["updated_at", "partition", "offset"]
SCHEMA = "movieId int, title string, genres string, updated_at timestamp, partition int, offset bigint"


def latest_movies(movies: DataFrame) -> DataFrame:
    """One row per movie: its latest version, whatever the order of the rows."""
    latest = F.max(F.struct(*SENT, "title", "genres")).alias("latest")
    return movies.groupBy("movieId").agg(latest).select(
        "movieId", "latest.title", "latest.genres", *[f"latest.{c}" for c in SENT])


def stream_current_catalogue(spark: SparkSession, topics: Topics, table: str, checkpoint: str,
                             starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Keep each movie of the movies topic once, with its latest title and genres, in the table at ``table``.

    Each micro-batch replaces the table as a whole, which suits a catalogue: it is small beside the
    messages. Readers (``read_catalogue``) never see a movie twice or a half-written batch. Messages that
    arrive late, twice or again after a restart change nothing, as only the latest version counts.
    """
    messages = stream_topic(spark, topics, schemas.MOVIES_TOPIC, starting_offsets, max_files_per_trigger,
                            checkpoint=checkpoint)
    record = R.movie_record(R.strip_record(R.text_of(F.col("value")), drop_cr=False))
    movies = rows_where(evaluated_once(messages, "_m", record), F.col("_m.reason").isNull()).select(
        "_m.movieId", "_m.title", "_m.genres", F.col("timestamp").alias("updated_at"), "partition", "offset")

    def write(batch: DataFrame, batch_id: int) -> None:
        known = versions.read(batch.sparkSession, table, SCHEMA)
        versions.replace(latest_movies(known.unionByName(batch)), table)

    return start(movies.writeStream.foreachBatch(write), checkpoint, available_now)


def read_catalogue(spark: SparkSession, table: str) -> DataFrame:
    """The catalogue as of the last micro-batch: ``movieId, title, genres, updated_at``."""
    return versions.read(spark, table, SCHEMA).select("movieId", "title", "genres", "updated_at")
