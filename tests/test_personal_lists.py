"""Lists without seen movies, for new raters, of similar movies, and the tables they are kept in."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee import session
from marquee.models.factors import from_tables
from marquee.operators import recommend as K
from marquee.operators import topk
from marquee.sources import versions


@pytest.mark.parametrize("budget", [64 << 20, 0])
def test_skipped_candidates_are_replaced_by_the_next_best(spark, budget):
    rng = np.random.default_rng(8)
    movies = [(j, [float(x) for x in rng.integers(-3, 4, 3)]) for j in range(41)]
    users = [(i, [float(x) for x in rng.integers(-3, 4, 3)],
              rng.permutation(45)[:rng.choice([0, 3, 38])].tolist()) for i in range(30)]
    users.append((30, [1.0, 1.0, 1.0], list(range(41))))  # has seen everything
    got = topk.top_k(spark.createDataFrame(users, "id int, features array<double>, skip array<int>"),
                     spark.createDataFrame(movies, "id int, features array<float>"), 5, 3, query_block=8,
                     candidate_block=7, max_broadcast_bytes=budget)
    assert dict(got.dtypes)["score"] == "double"
    want = []
    for user, taste, seen in users:
        scored = sorted((-float(np.dot(taste, f)), m) for m, f in movies if m not in seen)
        want += [(user, rank, m, -s) for rank, (s, m) in enumerate(scored[:5], 1)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_a_new_raters_ratings_are_summed_before_the_shuffle(spark, small_dir):
    movies = spark.createDataFrame([(1, [1.0, 2.0]), (2, [0.5, -1.0])], "id int, features array<float>")
    model = from_tables(movies.where("id < 0"), movies, 2)
    rows = spark.range(20_000).select((F.col("id") % 2).cast("int").alias("userId"),
                                      (F.col("id") % 3).cast("int").alias("movieId"), F.lit(4.0).alias("rating"))
    plan = K.taste_vectors(rows, model)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(userId")
    assert K.recommend_to_new_raters(rows, model).count() == 4


def test_readers_see_whole_versions_only(spark):
    path = session.work_dir(spark, "versions")
    assert versions.read(spark, path, "id long").count() == 0
    versions.replace(spark.range(5), path)
    reader = versions.read(spark, path, "id long")
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast(
        "long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        versions.replace(broken, path)
    assert versions.read(spark, path, "id long").count() == 5
    table = versions.read(spark, path, "id long")
    versions.replace(table.union(table), path)
    assert reader.count() == 5
    assert versions.read(spark, path, "id long").count() == 10
