"""Movies liked together, answers to requests by model version, their uptake, and the erasure of users."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee import session
from marquee.models.factors import FactorModel
from marquee.operators import records as rec
from marquee.operators import recommend as K
from marquee.plans import records, streams
from marquee.plans.models import ratings
from marquee.sources import versions
from marquee.streaming import scoring
from tests.conftest import DATA_DIR
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
                                     (records.erase_users, records.ERASE_USERS_SQL),
                                     (streams.stream_answer_requests, streams.STREAM_ANSWER_REQUESTS_SQL)])
def test_job_matches_sql(spark, scale, job, sql):
    root = f"{DATA_DIR}/{scale}"
    assert_same(job(spark, root), root, sql)


def test_uptake_counts_the_days_after_each_request(spark):
    """Made-up ratings on both sides of the limits of the wait."""
    day, asked = 86_400, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    at = int(asked.timestamp())
    factors = "id int, features array<float>"
    model = FactorModel(spark.createDataFrame([(1, [1.0]), (2, [1.0])], factors),
                        spark.createDataFrame([(m, [float(9 - m)]) for m in range(1, 7)], factors), 1)
    requests = spark.createDataFrame([(1, asked), (1, asked + dt.timedelta(days=20)), (2, asked), (3, asked), (None, asked)],
                                     "user_id int, requested_at timestamp")
    rows = [(1, 1, 5.0, at), (1, 2, 5.0, at + 1), (1, 3, 4.0, at + 30 * day), (1, 4, 5.0, at + 30 * day + 1),
            (1, 5, float("nan"), at + 25 * day), (1, 5, 5.0, at + 60 * day), (2, 6, 5.0, at + day), (3, 1, 5.0, at + day)]
    rated = spark.createDataFrame(rows, "userId int, movieId int, rating double, timestamp long")
    got = {r["rank"]: (r["requests"], r["taken"], r["liked"]) for r in K.uptake(requests, rated, model, 6).collect()}
    assert got == {1: (3, 0, 0), 2: (3, 1, 1), 3: (3, 2, 0), 4: (3, 1, 1), 5: (3, 2, 0), 6: (3, 1, 1)}


def test_erased_users_are_gone_and_others_stay(spark, small_dir):
    lines = ["68;20;4.5;1000", " 68 ,20", "68", "x68,20,4.5,1000", "168,20,4.5,1000", "userId,movieId", "", None, "6 8,1"]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in frame.select(rec.belongs_to("rating_lines", [68])).collect()] == [True] * 3 + [False] * 6
    counts = {r["table_name"]: r for r in records.erase_users(spark, small_dir).collect()}
    for name in rec.USER_OF_ROW:
        left = versions.read(spark, session.table_path(spark, name), "id long")
        assert left.count() == counts[name]["kept"] and left.where(rec.belongs_to(name, [68])).count() == 0


def test_a_new_version_answers_without_a_restart(spark):
    """Made-up requests in two files; the second model is completed between their micro-batches."""
    work = session.work_dir(spark, "answers")
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    schema = "request_id long, user_id int, requested_at timestamp"
    models = [(1, start, start + dt.timedelta(days=1)), (2, start, None)]
    factors = spark.createDataFrame([(1, 1, [1.0]), (2, 1, [1.0]), (2, 7, [2.0])], "version long, id long, features array<float>")

    def ask(number: int, day: int) -> None:
        rows = [(10 * number + i, user, start + dt.timedelta(days=day)) for i, user in enumerate([1, 1, 7, None])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/requests")

    def tables():
        return spark.createDataFrame(models, "version long, created_at timestamp, completed_at timestamp"), factors, factors

    ask(0, 0)
    ask(1, 2)
    query = scoring.stream_answer_requests(spark.readStream.schema(schema).parquet(f"{work}/requests"), tables,
                                           f"{work}/out", f"{work}/checkpoint", available_now=False)
    try:
        query.processAllAvailable()
        models[1] = (2, start, start + dt.timedelta(days=3))
        ask(2, 4)
        query.processAllAvailable()
    finally:
        query.stop()
    got = scoring.read_answers(spark, f"{work}/out").groupBy("request_id", "version").agg(F.count("*")).collect()
    assert sorted(map(tuple, got)) == [(10, 1, 1), (11, 1, 1), (20, 2, 2), (21, 2, 2), (22, 2, 2)]
