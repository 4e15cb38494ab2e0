"""Streaming and topic jobs over the tables, each run to completion in its own work folder.

The ``topic_messages`` table serves as a file log of both topics (``sources.topic.Topics``),
read by the same queries that would read a Kafka cluster. Every run gets a fresh folder under
the shared checkpoint root for its store, sink and checkpoint, and the job returns what its
sink holds once the input is consumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas, session
from marquee.operators import records as rec
from marquee.plans import records as R
from marquee.plans.models import factor_model
from marquee.plans.recommend import user_topk_sql
from marquee.sources import store as st
from marquee.sources import tables as tbl
from marquee.sources.topic import Topics, publish, read_topic
from marquee.streaming import aggregates as agg
from marquee.streaming import catalogue
from marquee.streaming import ingest
from marquee.streaming import scoring as sc


# Check SQL (DuckDB): a stream's final result equals the batch result over the whole topic.
USER_FEED_SQL = R.EXTRACT_USER_IDS_SQL
STREAM_USER_ACTIVITY_SQL = f"SELECT userId, count(*) AS cnt FROM ({R.DECODE_RATING_MESSAGES_SQL}) GROUP BY userId"
SCORE_TOPIC_STREAM_SQL = f"""
SELECT q.partition, q."offset", q.userId, q.movieId, q.timeStamp,
       list_dot_product(u.features, m.features)::FLOAT AS prediction
FROM ({R.PARSE_SCORE_REQUESTS_SQL}) q JOIN user_factors u ON u.id = q.userId JOIN movie_factors m ON m.id = q.movieId
"""
STREAM_USER_RECOMMENDATIONS_SQL = user_topk_sql(3, f"u.id IN (SELECT userId FROM ({R.EXTRACT_USER_IDS_SQL}))")
PUBLISH_RATINGS_TOPIC_SQL = f"SELECT 'ratings' AS topic, key, value FROM ({R.ENCODE_RATINGS_SQL})"
PUBLISH_MOVIES_TOPIC_SQL = f"SELECT 'movies' AS topic, key, value FROM ({R.ENCODE_MOVIES_SQL})"


def topic_log(root: str) -> Topics:
    """The message table of ``root`` as a file log of both topics."""
    return Topics(log_path=f"{tbl.table_path(root, 'topic_messages')}*")


def new_store(work: str) -> st.Store:
    """A store in ``work`` under a namespace of its own."""
    return st.Store(f"{work}/store", namespace=f"recommendation_{uuid.uuid4().hex[:10]}")


def state_partitions(spark: SparkSession) -> int:
    """State-store partitions for the stateful stream jobs: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def run(query: StreamingQuery) -> None:
    """Wait until a bounded query has consumed its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def create_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create a store's namespace and tables if absent; lists the tables of the namespace."""
    store = new_store(session.work_dir(spark, "create_store_tables"))
    st.ensure_tables(spark, store)
    return spark.sql(f"SHOW TABLES IN `{store.namespace}`").where("NOT isTemporary")


def ingest_ratings_topic(spark: SparkSession, root: str) -> DataFrame:
    """The ratings topic, from the earliest offset, ingested into a new store's ratings table."""
    work = session.work_dir(spark, "ingest_ratings_topic")
    store = new_store(work)
    run(ingest.ingest_ratings_topic(spark, topic_log(root), store, f"{work}/checkpoint"))
    return st.read(spark, store, "ratings")


def ingest_movies_topic(spark: SparkSession, root: str) -> DataFrame:
    """The movies topic, from the earliest offset, ingested into a new store's movies table."""
    work = session.work_dir(spark, "ingest_movies_topic")
    store = new_store(work)
    run(ingest.ingest_movies_topic(spark, topic_log(root), store, f"{work}/checkpoint"))
    return st.read(spark, store, "movies")


def score_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every request message of the ratings topic scored by the saved model.

    The topic log here is a replay, so the query starts from its earliest message.
    """
    work = session.work_dir(spark, "score_topic_stream")
    model = factor_model(spark, root).cached()
    try:
        run(sc.score_topic_stream(spark, topic_log(root), model, f"{work}/out", f"{work}/checkpoint",
                                  starting_offsets="earliest"))
    finally:
        model.release()
    return sc.read_scored_requests(spark, f"{work}/out")


def user_feed(spark: SparkSession, root: str) -> DataFrame:
    """User ids of the non-empty ratings messages, emitted in 2-second micro-batches."""
    work = session.work_dir(spark, "user_feed")
    q = sc.user_feed(spark, topic_log(root), f"{work}/out", f"{work}/checkpoint", every="2 seconds")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return sc.read_feed(spark, f"{work}/out").select("partition", "offset", "userId", "label")


def stream_user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top-3 movies for each user arriving on the ratings topic."""
    work = session.work_dir(spark, "stream_user_recommendations")
    model = factor_model(spark, root).cached()
    try:
        run(sc.stream_user_recommendations(spark, topic_log(root), model, f"{work}/out", f"{work}/checkpoint", k=3))
    finally:
        model.release()
    return sc.read_user_recommendations(spark, f"{work}/out")


def stream_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings messages per user, kept up to date from the ratings topic."""
    work = session.work_dir(spark, "stream_user_activity")
    run(agg.stream_user_activity(spark, topic_log(root), f"{work}/out", f"{work}/checkpoint",
                                 state_partitions=state_partitions(spark)))
    return agg.read_user_activity(spark, f"{work}/out")


def publish_ratings_topic(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratings published as messages to a ratings topic; returns the topic's messages."""
    topics = Topics(log_path=f"{session.work_dir(spark, 'publish_ratings_topic')}/topics")
    publish(rec.encode_ratings(tbl.stored_ratings(spark, root)), topics, schemas.RATINGS_TOPIC, partitions=6)
    return read_topic(spark, topics, schemas.RATINGS_TOPIC).select("topic", "key", "value")


def publish_movies_topic(spark: SparkSession, root: str) -> DataFrame:
    """The movie catalogue published as messages to a movies topic; returns the topic's messages."""
    topics = Topics(log_path=f"{session.work_dir(spark, 'publish_movies_topic')}/topics")
    publish(rec.encode_movies(tbl.movie_catalog(spark, root)), topics, schemas.MOVIES_TOPIC, partitions=2)
    return read_topic(spark, topics, schemas.MOVIES_TOPIC).select("topic", "key", "value")


STREAM_HOURLY_MESSAGE_COUNTS_SQL = R.HOURLY_MESSAGE_COUNTS_SQL


def stream_hourly_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and valid messages per topic and broker hour, kept up to date by a stream."""
    work = session.work_dir(spark, "stream_hourly_message_counts")
    run(agg.stream_hourly_message_counts(spark, topic_log(root), f"{work}/out", f"{work}/checkpoint",
                                         state_partitions=state_partitions(spark)))
    return agg.read_hourly_message_counts(spark, f"{work}/out")


STREAM_CURRENT_CATALOGUE_SQL = f"""
SELECT movieId, title, genres, updated_at FROM (
  SELECT d.movieId, d.title, d.genres, t.timestamp AS updated_at,
         row_number() OVER (PARTITION BY d.movieId ORDER BY t.timestamp DESC, t.partition DESC, t."offset" DESC) AS n
  FROM ({R.DECODE_MOVIE_MESSAGES_SQL}) d
  JOIN topic_messages t ON t.topic = 'movies' AND t.partition = d.partition AND t."offset" = d."offset") WHERE n = 1
"""


def stream_current_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Each movie of the movies topic once, with its latest title and genres."""
    work = session.work_dir(spark, "stream_current_catalogue")
    run(catalogue.stream_current_catalogue(spark, topic_log(root), f"{work}/catalogue", f"{work}/checkpoint"))
    return catalogue.read_catalogue(spark, f"{work}/catalogue")


STREAM_TRENDING_MOVIES_SQL = f"""
SELECT day, rank, movieId, users FROM (
  SELECT day, movieId, users, row_number() OVER (PARTITION BY day ORDER BY users DESC, movieId) AS rank FROM (
    SELECT (t.timestamp AT TIME ZONE 'UTC')::DATE AS day, d.movieId, count(DISTINCT d.userId) AS users
    FROM ({R.DECODE_RATING_MESSAGES_SQL}) d
    JOIN topic_messages t ON t.topic = 'ratings' AND t.partition = d.partition AND t."offset" = d."offset"
    GROUP BY day, d.movieId)) WHERE rank <= 10
"""


def stream_trending_movies(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ten most-rated movies, printed to the console while the ratings topic is read."""
    work = session.work_dir(spark, "stream_trending_movies")
    run(agg.stream_trending_movies(spark, topic_log(root), f"{work}/out", f"{work}/checkpoint",
                                   state_partitions=state_partitions(spark)))
    return agg.read_trending_movies(spark, f"{work}/out")


STREAM_ANSWER_REQUESTS_SQL = """
WITH asked AS (SELECT q.*, (SELECT max(v.version) FROM saved_models v WHERE v.completed_at <= q.requested_at) AS version
               FROM rec_requests q),
scored AS (SELECT a.request_id, a.version, u.id::INT AS userId, m.id::INT AS movieId,
                  list_dot_product(u.features, m.features)::FLOAT AS score
           FROM asked a JOIN saved_user_factors u ON u.version = a.version AND u.id = a.user_id
           JOIN saved_movie_factors m ON m.version = a.version)
SELECT request_id, rank, version, userId, movieId, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movieId) AS rank FROM scored) WHERE rank <= 10
"""


def stream_answer_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each recommendation request answered by the model version that was current when it was made."""
    work = session.work_dir(spark, "stream_answer_requests")
    requests = spark.readStream.schema(tbl.rec_requests(spark, root).schema).parquet(
        f"{tbl.table_path(root, 'rec_requests')}*")

    def model_tables() -> tuple[DataFrame, DataFrame, DataFrame]:
        return tuple(tbl.read_table(spark, root, name) for name in (
            "saved_models", "saved_user_factors", "saved_movie_factors"))

    run(sc.stream_answer_requests(requests, model_tables, f"{work}/out", f"{work}/checkpoint"))
    return sc.read_answers(spark, f"{work}/out")
