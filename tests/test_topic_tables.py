"""Tables kept from topics: the current catalogue and the daily charts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from marquee import session
from marquee.plans import streams as S
from marquee.sources.topic import Topics
from marquee.streaming import aggregates as agg
from marquee.streaming import catalogue
from tests.conftest import DATA_DIR
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (S.stream_current_catalogue, S.STREAM_CURRENT_CATALOGUE_SQL),
    (S.stream_trending_movies, S.STREAM_TRENDING_MOVIES_SQL),
])
def test_job_matches_sql(spark, scale, job, sql):
    root = f"{DATA_DIR}/{scale}"
    assert_same(job(spark, root), root, sql)


def _send(spark, path: str, topic: str, messages: list[tuple[str, int, dt.datetime]]) -> None:
    rows = [(None, text.encode(), topic, 0, offset, sent, 0) for text, offset, sent in messages]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                "timestamp timestamp, timestampType int").coalesce(1).write.mode("append").parquet(path)


def test_late_and_repeated_corrections_change_nothing(spark):
    path = session.work_dir(spark, "corrections")
    day = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    # Made-up messages: five versions of each of six movies.
    sent = [(f'{m},"Film {m}, take {v}",Drama,', 10 * m + v, day + dt.timedelta(hours=v))
            for m in range(6) for v in range(5)]
    shuffled = sent + random.Random(1).sample(sent, 12)
    random.Random(2).shuffle(shuffled)
    for at in range(0, len(shuffled), 11):
        _send(spark, f"{path}/log", "movies", shuffled[at:at + 11])
        S.run(catalogue.stream_current_catalogue(spark, Topics(log_path=f"{path}/log"), f"{path}/table",
                                                 f"{path}/checkpoint"))
        now = catalogue.read_catalogue(spark, f"{path}/table")
        assert now.count() == now.select("movieId").distinct().count()
    assert {(r["movieId"], r["title"]) for r in now.collect()} == {(m, f"Film {m}, take 4") for m in range(6)}


def test_late_ratings_count_in_their_own_day(spark):
    path = session.work_dir(spark, "charts")
    first, second = (dt.datetime(2026, 7, d, 23, 59, 59, tzinfo=dt.timezone.utc) for d in (1, 2))
    batches = [[("1,10,4.0,5", 0, first), ("2,10,4.0,5", 1, first), ("1,11,4.0,5", 2, first)],
               [("1,10,4.0,5", 3, second)],
               [("3,11,4.0,5", 4, first), ("4,11,4.0,5", 5, first), ("1,11,2.0,9", 6, first)]]
    for batch in batches:
        _send(spark, f"{path}/log", "ratings", batch)
        S.run(agg.stream_trending_movies(spark, Topics(log_path=f"{path}/log"), f"{path}/out", f"{path}/checkpoint",
                                         state_partitions=2))
    want = [(first.date(), 1, 11, 3), (first.date(), 2, 10, 2), (second.date(), 1, 10, 1)]
    assert sorted(tuple(r) for r in agg.read_trending_movies(spark, f"{path}/out").collect()) == want
    agg.compact_trending_movies(spark, f"{path}/out")
    assert sorted(tuple(r) for r in agg.read_trending_movies(spark, f"{path}/out").collect()) == want
    assert agg.read_trending_movies(spark, f"{path}/out", 1).where(F.col("rank") > 1).count() == 0
