"""Running aggregates over arriving ratings, with their state in the query checkpoint.

Each query keeps a streaming aggregation in Spark's state store and emits, per micro-batch,
only the keys that changed (update mode) to a batch-keyed change log; the reader folds the
log into the current result. Nothing is recomputed from the start and no output grows with
the number of batches beyond the changed keys.

Distinct raters per movie cannot be a streaming ``count_distinct``. The state is kept per
(movie, user) pair instead: each pair records the batch time it was first and last seen, so
a pair whose two times are equal arrived in the current batch and adds one rater to its
movie. State is spread over pairs, so a blockbuster movie or a hyperactive user never piles
up in one state row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.functions import records as R
from marquee.models.factors import FactorModel
from marquee.operators import records as rec
from marquee.operators.scoring import finite_rating, predict
from marquee.sources import files
from marquee.sources.topic import Topics, stream_topic
from marquee.streaming.sinks import compact_log, latest_fold, latest_per_key, read_log, start, write_log_batch

MOVIE_STATS_LOG = "movieId int, maxr double, minr double, new_raters bigint"


def stream_movie_rating_stats(spark: SparkSession, folder: str, output: str, checkpoint: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Keep per-movie highest and lowest rating and distinct raters as rating files arrive."""
    ratings = rec.parse_rating_lines(files.stream_lines(spark, folder, max_files_per_trigger))
    pairs = ratings.withColumn("_seen", F.current_timestamp()).groupBy("movieId", "userId").agg(
        F.max("rating").alias("maxr"), F.min("rating").alias("minr"),
        F.min("_seen").alias("first"), F.max("_seen").alias("last"))

    def write(changed: DataFrame, batch_id: int) -> None:
        per_movie = changed.groupBy("movieId").agg(
            F.max("maxr").alias("maxr"), F.min("minr").alias("minr"),
            F.count_if(F.col("first") == F.col("last")).alias("new_raters"))
        write_log_batch(per_movie, output, batch_id)

    return start(pairs.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now,
                 state_partitions=state_partitions, spark=spark)


def read_movie_rating_stats(spark: SparkSession, output: str) -> DataFrame:
    """Current ``movieId, maxr, minr, cntu`` from ``stream_movie_rating_stats``."""
    log = read_log(spark, output, MOVIE_STATS_LOG)
    return log.groupBy("movieId").agg(F.max("maxr").alias("maxr"), F.min("minr").alias("minr"),
                                      F.sum("new_raters").cast("bigint").alias("cntu"))


def compact_movie_rating_stats(spark: SparkSession, output: str) -> int | None:
    """Fold the movie statistics log into one snapshot row per movie."""
    def fold(log: DataFrame) -> DataFrame:
        return log.groupBy("movieId").agg(F.max("maxr").alias("maxr"), F.min("minr").alias("minr"),
                                          F.sum("new_raters").cast("bigint").alias("new_raters"))
    return compact_log(spark, output, MOVIE_STATS_LOG, fold)


def compact_user_activity(spark: SparkSession, output: str) -> int | None:
    """Fold the user activity log into its latest count per user."""
    return compact_log(spark, output, "userId int, cnt bigint", latest_fold(["userId"]))


def stream_user_activity(spark: SparkSession, topics: Topics, output: str, checkpoint: str,
                         starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
                         available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the number of valid ratings messages per user."""
    messages = stream_topic(spark, topics, "ratings", starting_offsets, max_files_per_trigger,
                            checkpoint=checkpoint)
    counts = rec.decode_rating_messages(messages).groupBy("userId").agg(F.count(F.lit(1)).alias("cnt"))

    def write(changed: DataFrame, batch_id: int) -> None:
        write_log_batch(changed, output, batch_id)

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now,
                 state_partitions=state_partitions, spark=spark)


def read_user_activity(spark: SparkSession, output: str) -> DataFrame:
    """Current ``userId, cnt`` from ``stream_user_activity``."""
    log = read_log(spark, output, "userId int, cnt bigint")
    return latest_per_key(log, ["userId"]).drop("batch_id")


def compact_scored_rmse(spark: SparkSession, output: str) -> int | None:
    """Fold the model error log into its latest totals."""
    return compact_log(spark, output, "rows bigint, sse double", lambda log: log.orderBy(F.desc("batch_id"))
                       .limit(1).drop("batch_id"))


def stream_scored_rmse(spark: SparkSession, folder: str, model: FactorModel, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep the model's error on finite ratings arriving under ``folder`` that it can score."""
    ratings = rec.parse_rating_lines(files.stream_lines(spark, folder, max_files_per_trigger))
    scored = predict(ratings.where(finite_rating()), model, cold_start="drop")
    err = F.col("prediction").cast("double") - F.col("rating")
    totals = scored.agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("sse"))

    def write(changed: DataFrame, batch_id: int) -> None:
        write_log_batch(changed, output, batch_id)

    return start(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now,
                 state_partitions=state_partitions, spark=spark)


def read_scored_rmse(spark: SparkSession, output: str) -> DataFrame:
    """Current ``rows, rmse`` from ``stream_scored_rmse`` (rmse null while rows is 0)."""
    log = read_log(spark, output, "rows bigint, sse double")
    last = log.agg(F.max_by(F.struct("rows", "sse"), "batch_id").alias("t"))
    rows = F.coalesce(F.col("t.rows"), F.lit(0)).cast("bigint")
    rmse = F.when(rows > 0, F.sqrt(F.col("t.sse") / rows))
    return last.select(rows.alias("rows"), rmse.alias("rmse"))


def stream_hourly_message_counts(spark: SparkSession, topics: Topics, output: str, checkpoint: str,
                                 topic_names: tuple[str, ...] = ("ratings", "movies"),
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Keep messages and valid messages per topic and UTC hour of broker time.

    No watermark: a message arriving hours late still lands in its own hour. The state is one
    row per (topic, hour), so it grows by 24 rows per topic and day.
    """
    from functools import reduce

    streams = [stream_topic(spark, topics, t, "earliest", max_files_per_trigger) for t in topic_names]
    messages = reduce(lambda a, b: a.unionByName(b), streams)
    counts = rec.hourly_message_counts(messages)

    def write(changed: DataFrame, batch_id: int) -> None:
        write_log_batch(changed, output, batch_id)

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now,
                 state_partitions=state_partitions, spark=spark)


def read_hourly_message_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``topic, hour, messages, valid`` from ``stream_hourly_message_counts``."""
    log = read_log(spark, output, "topic string, hour timestamp, messages bigint, valid bigint")
    return latest_per_key(log, ["topic", "hour"]).drop("batch_id")


def compact_hourly_message_counts(spark: SparkSession, output: str) -> int | None:
    """Fold the hourly counts log into the latest counts per topic and hour."""
    return compact_log(spark, output, "topic string, hour timestamp, messages bigint, valid bigint",
                       latest_fold(["topic", "hour"]))


DAILY_RATERS_LOG = "day date, movieId int, new_users bigint"


def stream_trending_movies(spark: SparkSession, topics: Topics, output: str, checkpoint: str, k: int = 10,
                           starting_offsets: str = "earliest", max_files_per_trigger: int | None = None,
                           available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Keep each day's ``k`` movies with the most raters, and print the charts that change to the console.

    A day is the UTC date on which the broker got a message. There is no watermark, so a message counts
    in its own day however late it comes; the state has a row per day, movie and user.
    """
    messages = stream_topic(spark, topics, schemas.RATINGS_TOPIC, starting_offsets, max_files_per_trigger,
                            checkpoint=checkpoint)
    record = R.rating_record(R.strip_record(R.text_of(F.col("value")), drop_cr=False))
    valid = rec.rows_where(rec.evaluated_once(messages, "_r", record), F.col("_r.reason").isNull())
    # From epoch seconds, so that it is a UTC day whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    pairs = valid.select(day.alias("day"), "_r.movieId", "_r.userId", F.current_timestamp().alias("_seen")).groupBy(
        "day", "movieId", "userId").agg(F.min("_seen").alias("first"), F.max("_seen").alias("last"))

    def write(changed: DataFrame, batch_id: int) -> None:
        new = changed.where("first = last").groupBy("day", "movieId").agg(F.count("*").alias("new_users"))
        write_log_batch(new, output, batch_id)
        days = read_log(changed.sparkSession, output, DAILY_RATERS_LOG).where(
            F.col("batch_id") == batch_id).select("day").distinct()
        charts = read_trending_movies(changed.sparkSession, output, k, days).orderBy("day", "rank")
        charts.write.format("console").mode("append").option("numRows", 10 * k).save()

    return start(pairs.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now,
                 state_partitions=state_partitions, spark=spark)


def read_trending_movies(spark: SparkSession, output: str, k: int = 10, days: DataFrame | None = None) -> DataFrame:
    """Current charts of all days, or of the given ``days``: ``day, rank, movieId, users``."""
    log = read_log(spark, output, DAILY_RATERS_LOG)
    if days is not None:
        log = log.join(days, "day", "left_semi")
    users = log.groupBy("day", "movieId").agg(F.sum("new_users").cast("bigint").alias("users"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("users"), "movieId"))
    return users.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "movieId", "users")


def compact_trending_movies(spark: SparkSession, output: str) -> int | None:
    """Fold the log of daily raters into one row per day and movie."""
    def fold(log: DataFrame) -> DataFrame:
        return log.groupBy("day", "movieId").agg(F.sum("new_users").cast("bigint").alias("new_users"))
    return compact_log(spark, output, DAILY_RATERS_LOG, fold)
