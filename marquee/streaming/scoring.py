"""Streams scored with a factor model, and per-batch top-k lists for arriving ids.

The model's factor tables are static DataFrames; pass ``model.cached()`` to load the model
once for the life of the query (and unpersist its tables when the query ends). Each
micro-batch is joined to them as a table of its own: they are broadcast if their checked size
allows, and else the keys that are frequent in this batch are split over several tasks. Results go to a
log in which each batch is written once. Top-k lists are computed for the distinct ids of the batch
(kept in memory while the batch is ranked, so the source is read once); readers keep one list per id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.functions import records as R
from marquee.models.factors import FactorModel, from_tables
from marquee.operators import records as rec
from marquee.operators import recommend as K
from marquee.operators.ordering import attach_row
from marquee.operators.scoring import predict
from marquee.sources import files
from marquee.sources.topic import Topics, stream_topic
from marquee.streaming.sinks import compact_log, latest_fold, latest_per_key, read_log, start, write_log_batch


SCORED_LINES = "source string, line_no bigint, userId int, movieId int, rating double, timestamp bigint, prediction float"
SCORED_REQUESTS = "partition int, offset bigint, userId int, movieId int, timeStamp bigint, prediction float"


def score_rating_file_stream(spark: SparkSession, folder: str, model: FactorModel, output: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Append ``prediction`` to every valid rating line arriving under ``folder``.

    Lines whose user or movie the model lacks are dropped. Read the result with ``read_scored_lines``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        ratings = rec.read_ratings_lines(files.with_line_numbers(batch))
        write_log_batch(predict(ratings, model, cold_start="drop"), output, batch_id)

    lines = files.stream_lines(spark, folder, max_files_per_trigger)
    return start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def read_scored_lines(spark: SparkSession, output: str) -> DataFrame:
    """Every rating line scored so far, with its file, line number and ``prediction``."""
    return read_log(spark, output, SCORED_LINES).drop("batch_id")


def score_topic_stream(spark: SparkSession, topics: Topics, model: FactorModel, output: str, checkpoint: str,
                       starting_offsets: str = "latest", max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Score each request on the ratings topic; read the result with ``read_scored_requests``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_log_batch(predict(batch, model, cold_start="drop"), output, batch_id)

    messages = stream_topic(spark, topics, schemas.RATINGS_TOPIC, starting_offsets, max_files_per_trigger,
                            checkpoint=checkpoint)
    requests = rec.parse_score_requests(messages)
    return start(requests.writeStream.foreachBatch(write), checkpoint, available_now)


def read_scored_requests(spark: SparkSession, output: str) -> DataFrame:
    """Every request scored so far: ``partition, offset, userId, movieId, timeStamp, prediction``."""
    return read_log(spark, output, SCORED_REQUESTS).drop("batch_id")


def user_feed(spark: SparkSession, topics: Topics, output: str, checkpoint: str,
              every: str = "2 seconds", starting_offsets: str = "earliest") -> StreamingQuery:
    """The labelled user id of every non-empty ratings message, in ``every`` micro-batches."""
    messages = stream_topic(spark, topics, "ratings", starting_offsets, checkpoint=checkpoint)
    feed = rec.extract_user_ids(messages)
    writer = feed.writeStream.format("parquet").option("path", output).outputMode("append")
    return start(writer, checkpoint, processing_time=every)


def read_feed(spark: SparkSession, output: str) -> DataFrame:
    """Rows committed so far by ``user_feed``."""
    return spark.read.parquet(output)


def stream_user_recommendations(spark: SparkSession, topics: Topics, model: FactorModel, output: str,
                                checkpoint: str, k: int = 3, starting_offsets: str = "earliest",
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Top-k movies for each user arriving on the ratings topic, computed per micro-batch."""
    messages = stream_topic(spark, topics, "ratings", starting_offsets, max_files_per_trigger,
                            checkpoint=checkpoint)
    users = messages.where(F.col("value").isNotNull() & (F.octet_length("value") > 0)).select(
        R.leading_user_id(F.col("value").cast("string")).alias("userId"))

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = batch.distinct().persist()
        try:
            write_log_batch(K.recommend_for_users(model, ids, k), output, batch_id)
        finally:
            ids.unpersist()

    return start(users.writeStream.foreachBatch(write), checkpoint, available_now)


def read_user_recommendations(spark: SparkSession, output: str) -> DataFrame:
    """One list per user from ``stream_user_recommendations``: ``userId, rank, movieId, score``."""
    log = read_log(spark, output, K.USER_RECS)
    return latest_per_key(log, ["userId"]).drop("batch_id")


def stream_movie_audiences(spark: SparkSession, folder: str, model: FactorModel, output: str,
                           checkpoint: str, k: int = 5, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Top-k users for each movie rated in files arriving under ``folder``, stamped ``processed_at``."""
    movies = rec.parse_rating_lines(files.stream_lines(spark, folder, max_files_per_trigger)).select("movieId")

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = batch.distinct().persist()
        try:
            recs = K.recommend_for_movies(model, ids, k).withColumn("processed_at", F.current_timestamp())
            write_log_batch(recs, output, batch_id)
        finally:
            ids.unpersist()

    return start(movies.writeStream.foreachBatch(write), checkpoint, available_now)


def read_movie_audiences(spark: SparkSession, output: str) -> DataFrame:
    """One list per movie from ``stream_movie_audiences``."""
    log = read_log(spark, output, K.MOVIE_RECS + ", processed_at timestamp")
    return latest_per_key(log, ["movieId"]).drop("batch_id")


def compact_user_recommendations(spark: SparkSession, output: str) -> int | None:
    """Fold the per-user recommendation log into one list per user."""
    return compact_log(spark, output, K.USER_RECS, latest_fold(["userId"]))


def compact_movie_audiences(spark: SparkSession, output: str) -> int | None:
    """Fold the per-movie audience log into one list per movie."""
    return compact_log(spark, output, K.MOVIE_RECS + ", processed_at timestamp", latest_fold(["movieId"]))


ANSWERS = "request_id bigint, rank int, version bigint, userId int, movieId int, score float"


def answering_version(requests: DataFrame, models: DataFrame) -> DataFrame:
    """``requests`` with ``version``: the highest one complete when the request was made, null if none was.

    ``models`` has one row per version, so all of them fit into one value.
    """
    complete = models.where("completed_at IS NOT NULL").agg(
        F.collect_list(F.struct("version", "completed_at")).alias("_complete"))
    ready = F.filter("_complete", lambda v: v["completed_at"] <= F.col("requested_at"))
    return attach_row(requests, complete).withColumn(
        "version", F.array_max(F.transform(ready, lambda v: v["version"]))).drop("_complete")


def stream_answer_requests(requests: DataFrame, model_tables: Callable[[], tuple[DataFrame, DataFrame, DataFrame]],
                           output: str, checkpoint: str, k: int = 10, available_now: bool = True) -> StreamingQuery:
    """Answer each request of a stream with the user's top-k movies of the model that was current then.

    ``requests`` has ``request_id, user_id, requested_at``. ``model_tables`` reads the store's models and the
    user and movie factors of all versions; it is called for every micro-batch, so a version that has been
    completed answers without a restart. Users whom their version lacks, and requests made before any was
    complete, get no rows. Read the result with ``read_answers``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        models, users, movies = model_tables()
        asked = answering_version(batch, models).where("version IS NOT NULL").persist()
        try:
            answers = batch.sparkSession.createDataFrame([], ANSWERS)
            for version, in asked.select("version").distinct().collect():
                of_version = F.col("version") == version
                model = from_tables(users.where(of_version), movies.where(of_version))
                found = K.answer_requests(asked.where(of_version), model, k)
                answers = answers.unionByName(found.withColumn("version", F.lit(version)))
            write_log_batch(answers, output, batch_id)
        finally:
            asked.unpersist()

    return start(requests.writeStream.foreachBatch(write), checkpoint, available_now)


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Every answer given so far: ``request_id, rank, version, userId, movieId, score``."""
    return read_log(spark, output, ANSWERS).drop("batch_id")
