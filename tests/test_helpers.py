"""Small helpers: split thresholds, partition sizing, dot products, the console sink."""

from __future__ import annotations

import os
import tempfile
from marquee.session import shuffle_partitions_for
from marquee.sources import files
from marquee.streaming.sinks import to_console


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 2**40) == 409600


def test_console_sink_prints_arriving_lines(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{work}/in")
    with open(f"{work}/in/a.csv", "w") as f:
        f.write("1,2,3.0,4\n")
    q = to_console(files.stream_lines(spark, f"{work}/in"), f"{work}/ck")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert q.lastProgress is not None and q.lastProgress["numInputRows"] == 1


def test_hot_keys_are_sampled_below_no_join(spark, monkeypatch):
    from marquee.models.factors import FactorModel
    from marquee.operators import joins, scoring
    ratings = spark.range(3000).selectExpr(
        "CAST(IF(id % 3 = 0, 0, id % 50) AS INT) AS userId", "CAST(IF(id % 2 = 0, 1, id % 40) AS INT) AS movieId",
        "CAST(id % 5 AS DOUBLE) AS rating")
    factors = spark.range(45).selectExpr("id", "array(CAST(id AS FLOAT), CAST(1 AS FLOAT)) AS features")
    model = FactorModel(factors, factors, 2)
    want = sorted(map(tuple, scoring.predict(ratings, model).collect()))
    sampled = []
    find = joins.hot_keys
    monkeypatch.setattr(joins, "fits_broadcast", lambda *a: False)
    monkeypatch.setattr(joins, "hot_keys", lambda df, key: sampled.append(df) or find(df, key, sample_fraction=1.0))
    assert sorted(map(tuple, scoring.predict(ratings, model).collect())) == want
    assert len(sampled) == 2
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df in sampled)
