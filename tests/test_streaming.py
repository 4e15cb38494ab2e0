"""Streaming jobs: final results equal the batch results, restarts add nothing."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from marquee.operators import analytics as A
from marquee.operators import records as rec
from marquee.plans import records as R
from marquee.plans import streams as S
from marquee.sources import files
from marquee.sources import store as st
from marquee.sources.topic import Topics, publish, read_topic
from marquee.streaming import aggregates as agg
from marquee.streaming.sinks import start
from tests.conftest import DATA_DIR
from tests.oracle import assert_same, rows_of, sql_rows

CASES = [
    ("user_feed", S.user_feed, S.USER_FEED_SQL),
    ("stream_user_activity", S.stream_user_activity, S.STREAM_USER_ACTIVITY_SQL),
    ("score_topic_stream", S.score_topic_stream, S.SCORE_TOPIC_STREAM_SQL),
    ("stream_user_recommendations", S.stream_user_recommendations, S.STREAM_USER_RECOMMENDATIONS_SQL),
    ("publish_ratings_topic", S.publish_ratings_topic, S.PUBLISH_RATINGS_TOPIC_SQL),
    ("publish_movies_topic", S.publish_movies_topic, S.PUBLISH_MOVIES_TOPIC_SQL),
    ("stream_hourly_message_counts", S.stream_hourly_message_counts, S.STREAM_HOURLY_MESSAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, mid_dir, name, job, sql):
    assert_same(job(spark, mid_dir), mid_dir, sql)


def test_encode_movies_matches_sql(spark, mid_dir):
    assert_same(R.encode_movies(spark, mid_dir), mid_dir, R.ENCODE_MOVIES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_ingestion_equals_decoding(spark, scale):
    root = f"{DATA_DIR}/{scale}"
    ratings = S.ingest_ratings_topic(spark, root)
    ids = [r.id for r in ratings.select("id").collect()]
    assert len(ids) == len(set(ids))
    want = sql_rows(root, f"SELECT userId, movieId, rating, timestamp FROM ({R.DECODE_RATING_MESSAGES_SQL})")
    assert sorted(rows_of(ratings.drop("id")), key=repr) == sorted(want, key=repr)
    movies = S.ingest_movies_topic(spark, root)
    messages = spark.read.parquet(f"{root}/topic_messages.parquet")
    decoded = rec.decode_movie_messages(messages).drop("partition", "offset")
    assert sorted(rows_of(movies.drop("id")), key=repr) == sorted(rows_of(decoded), key=repr)


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_read_lines_keeps_line_numbers_and_cr(spark):
    # Made-up files: CRLF endings, an empty line, no final newline.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{work}/x", "f.csv", "h\r\n\r\nlast")
    _write(f"{work}/x", "e.csv", "")
    got = sorted(tuple(r) for r in files.read_lines(spark, work).collect())
    assert got == [("x/f.csv", 1, "h\r"), ("x/f.csv", 2, "\r"), ("x/f.csv", 3, "last")]


def test_stream_stats_equal_batch_over_many_batches(spark, small_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{small_dir}/rating_lines.parquet")
    sources = [r.source for r in lines.select("source").distinct().orderBy("source").collect()]
    for i, src in enumerate(sources):
        rows = lines.where(F.col("source") == src).orderBy("line_no").collect()
        _write(f"{work}/in/{i:04d}", "f.csv", "".join(r.line + "\n" for r in rows))
    S.run(agg.stream_movie_rating_stats(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=2))
    got = agg.read_movie_rating_stats(spark, f"{work}/out")
    want = A.movie_rating_stats(rec.parse_rating_lines(lines))
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(want), key=repr)


def test_file_log_publish_appends_offsets(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topics = Topics(log_path=f"{work}/log")
    msgs = spark.createDataFrame([(None, f"m{i}".encode()) for i in range(10)], "key binary, value binary")
    publish(msgs, topics, "t", partitions=3)
    publish(msgs.union(msgs).repartition(7), topics, "t", partitions=3)
    assert len(read_topic(spark, topics, "t").inputFiles()) > 7  # more tasks than topic partitions
    got = read_topic(spark, topics, "t").collect()
    keys = {(r.partition, r.offset) for r in got}
    assert len(got) == 30 and len(keys) == 30 and {r.partition for r in got} == {0, 1, 2}
    for p in {r.partition for r in got}:
        offs = sorted(r.offset for r in got if r.partition == p)
        assert offs == list(range(len(offs)))


def test_store_tables_are_created(spark):
    names = sorted(r.tableName for r in S.create_store_tables(spark, f"{DATA_DIR}/sf0.001").collect())
    assert names == ["movies", "ratings"]


def test_start_requires_checkpoint_per_query(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(f"{work}/in", "a.csv", "1,2,3.0,4\n")
    q = start(files.stream_lines(spark, f"{work}/in").writeStream.format("memory").queryName("lines_probe"),
              f"{work}/ck")
    S.run(q)
    assert spark.sql("SELECT count(*) FROM lines_probe").first()[0] == 1


def test_folder_csv_reader_equals_line_table(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/rating_lines.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for src in [r.source for r in lines.select("source").distinct().collect()]:
        rows = lines.where(F.col("source") == src).orderBy("line_no").collect()
        _write(os.path.dirname(f"{work}/{src}"), os.path.basename(src), "".join(r.line + "\n" for r in rows))
    got = files.read_ratings_csv(spark, work)
    want = rec.read_ratings_lines(lines)
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(want), key=repr)


def test_repeated_batch_is_stored_once_for_every_reader(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = st.Store(f"{work}/store", "replayed_batches")
    st.ensure_tables(spark, store)
    rated = spark.createDataFrame([(1, 10, 3.5, 7), (2, 10, 4.0, 8)],
                                  "userId int, movieId int, rating double, timestamp long")
    for _ in range(2):  # each call makes new record ids
        st.write_batch(rec.ratings_to_store(rated), store, "ratings", "w", 0)
        first = sorted(rows_of(st.read(spark, store, "ratings")), key=repr)
    st.write_batch(rec.ratings_to_store(rated.limit(1)), store, "ratings", "w", 1)
    # A batch whose writer was lost before it was complete.
    rec.ratings_to_store(rated).write.parquet(f"{store.path('ratings')}/_writing/w-000000000002-0123456789ab")
    spark.catalog.refreshTable("replayed_batches.ratings")
    got = sorted(rows_of(st.read(spark, store, "ratings")), key=repr)
    assert len(got) == 3 and set(map(repr, first)) <= set(map(repr, got))
    assert sorted(rows_of(spark.table("replayed_batches.ratings")), key=repr) == got


def test_file_log_latest_skips_messages_already_there(spark):
    import time as _time
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topics = Topics(log_path=f"{work}/log")
    old = spark.createDataFrame([(None, b"1,2,3.0,4")], "key binary, value binary")
    publish(old, topics, "ratings", partitions=1)
    _time.sleep(1.1)
    from marquee.sources.topic import stream_topic
    stream = stream_topic(spark, topics, "ratings", starting_offsets="latest")
    new = spark.createDataFrame([(None, b"5,6,7.0,8")], "key binary, value binary")
    publish(new, topics, "ratings", partitions=1)
    q = start(stream.select(F.col("value").cast("string").alias("v")).writeStream.format("memory")
              .queryName("latest_probe"), f"{work}/ck")
    S.run(q)
    assert [r.v for r in spark.sql("SELECT v FROM latest_probe").collect()] == ["5,6,7.0,8"]


def test_latest_start_reads_what_arrives_while_stopped(spark, small_dir):
    from marquee.plans.models import factor_model
    from marquee.streaming import scoring
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topics, model = Topics(log_path=f"{work}/log"), factor_model(spark, small_dir)
    user, movie = (f.orderBy("id").first()["id"] for f in (model.users, model.movies))

    def ask(stamp):
        request = spark.createDataFrame([(None, f"{user},{movie},4.0,{stamp}".encode())], "key binary, value binary")
        publish(request, topics, "ratings", partitions=1)

    def run():
        S.run(scoring.score_topic_stream(spark, topics, model, f"{work}/out", f"{work}/ck"))

    ask(1)
    time.sleep(1.1)
    run()
    time.sleep(1.1)
    ask(2)
    time.sleep(1.1)
    run()
    run()
    assert [r.timeStamp for r in scoring.read_scored_requests(spark, f"{work}/out").collect()] == [2]


def test_compacted_log_reads_the_same(spark, mid_dir):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = spark.read.parquet(f"{mid_dir}/rating_lines.parquet")
    sources = [r.source for r in lines.select("source").distinct().orderBy("source").collect()]
    half = len(sources) // 2
    assert half >= 2

    def drop(names, offset):
        for i, src in enumerate(names):
            rows = lines.where(F.col("source") == src).orderBy("line_no").collect()
            _write(f"{work}/in/{offset + i:04d}", "f.csv", "".join(r.line + "\n" for r in rows))

    drop(sources[:half], 0)
    S.run(agg.stream_movie_rating_stats(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1))
    covered = agg.compact_movie_rating_stats(spark, f"{work}/out")
    assert covered is not None
    drop(sources[half:], half)
    S.run(agg.stream_movie_rating_stats(spark, f"{work}/in", f"{work}/out", f"{work}/ck", max_files_per_trigger=1))
    got = agg.read_movie_rating_stats(spark, f"{work}/out")
    want = A.movie_rating_stats(rec.parse_rating_lines(lines))
    assert sorted(rows_of(got), key=repr) == sorted(rows_of(want), key=repr)


def test_compacting_latest_wins_logs_keeps_results(spark, small_dir):
    from marquee.streaming import scoring as sc
    root = small_dir
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.run(agg.stream_user_activity(spark, S.topic_log(root), f"{work}/a", f"{work}/ck_a"))
    before = sorted(rows_of(agg.read_user_activity(spark, f"{work}/a")))
    assert agg.compact_user_activity(spark, f"{work}/a") is not None
    assert sorted(rows_of(agg.read_user_activity(spark, f"{work}/a"))) == before
    S.run(sc.stream_user_recommendations(spark, S.topic_log(root), S.factor_model(spark, root), f"{work}/r",
                                         f"{work}/ck_r", k=3))
    before = sorted(rows_of(sc.read_user_recommendations(spark, f"{work}/r")))
    sc.compact_user_recommendations(spark, f"{work}/r")
    assert sorted(rows_of(sc.read_user_recommendations(spark, f"{work}/r"))) == before
    S.run(agg.stream_hourly_message_counts(spark, S.topic_log(root), f"{work}/h", f"{work}/ck_h"))
    before = sorted(rows_of(agg.read_hourly_message_counts(spark, f"{work}/h")))
    agg.compact_hourly_message_counts(spark, f"{work}/h")
    assert sorted(rows_of(agg.read_hourly_message_counts(spark, f"{work}/h"))) == before


@pytest.fixture(params=[("96", "4194304"), ("700", "0")], ids=["a block per task", "several blocks per task"])
def small_blocks(spark, request):
    """Files are read in blocks of some bytes."""
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    for key, value in zip(keys, request.param):
        spark.conf.set(key, value)
    yield
    for key in keys:
        spark.conf.unset(key)


def test_files_in_many_blocks_keep_their_line_numbers(spark, small_blocks):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = []
    for name in ("a", "b", "c"):
        lines = [f"{name}{i}," + "é" * (i % 7) + "\r" * (i % 3 == 0) + ("x\ry" if i % 5 == 0 else "") for i in range(150)]
        lines[40:60] = [""] * 20
        _write(f"{work}/in/{name}", "f.csv", "\n".join(lines))
        want += [(f"{name}/f.csv", n, line) for n, line in enumerate(lines, 1)]
    got = files.read_lines(spark, f"{work}/in")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert got.where("source = 'b/f.csv' AND line LIKE 'b14%'").agg(F.min("line_no")).first()[0] == 15
