"""Training invariants, storage round trips and the end-to-end runs (SQL cannot reproduce a fit)."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.models.factors import from_tables
from marquee.operators import scoring as S
from marquee.plans import models as M
from marquee.plans import pipeline as P
from tests.oracle import sql_rows


def _planted(spark, users=200, movies=100, rank=3, observed=0.4, seed=11):
    # Made-up ratings from seeded low-rank factors with a little noise.
    rng = np.random.default_rng(seed)
    u = rng.uniform(0.4, 1.3, (users, rank))
    m = rng.uniform(0.4, 1.3, (movies, rank))
    rows = []
    for i in range(users):
        for j in range(movies):
            if rng.random() < observed:
                rows.append((i, j, float(u[i] @ m[j] + rng.normal(0, 0.05)), 0))
    return spark.createDataFrame(rows, "userId int, movieId int, rating double, timestamp bigint")


def test_train_evaluate_from_store_law(spark, mid_dir):
    (train_rows, test_rows, scored, rmse, base), = P.train_evaluate_from_store(spark, mid_dir).collect()
    (finite,), = sql_rows(mid_dir, "SELECT count(*) FROM stored_ratings WHERE isfinite(rating)")
    assert train_rows + test_rows == finite and scored > 0
    assert math.isfinite(rmse) and rmse >= 0 and rmse < base


def test_refresh_switches_to_new_version(spark, small_dir):
    spark.conf.set("marquee.model.path", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    try:
        (prev1, cur1, rank, users, movies), = P.refresh_model_version(spark, small_dir).collect()
        (prev2, cur2, *_), = P.refresh_model_version(spark, small_dir).collect()
    finally:
        spark.conf.unset("marquee.model.path")
    assert prev1 is None and prev2 == cur1 and cur2 != cur1 and rank == 10 and users > 0 and movies > 0


def test_factor_rows_shape(spark, small_dir):
    model = from_tables(spark.read.parquet(f"{small_dir}/user_factors.parquet"),
                        spark.read.parquet(f"{small_dir}/movie_factors.parquet"))
    kinds = {r.kind for r in model.factor_rows().select("kind").distinct().collect()}
    assert kinds == {"user", "movie"}
    assert model.factor_rows().where(F.size("features") != 10).count() == 0


def test_rmse_matches_spark_evaluator(spark, small_dir):
    from pyspark.ml.evaluation import RegressionEvaluator
    pairs = S.pair_predictions(M.ratings(spark, small_dir), M.factor_model(spark, small_dir))
    ours = S.rmse(pairs).first()["rmse"]
    theirs = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction").evaluate(
        pairs.withColumn("prediction", F.col("prediction").cast("double")))
    assert abs(ours - theirs) < 1e-9


def test_random_split_is_disjoint_and_whole(spark, small_dir):
    rows = S.split_ratings(M.ratings(spark, small_dir), method="random")
    n = rows.count()
    train = rows.where("is_train").count()
    assert 0.7 * n < train < 0.9 * n and rows.where("is_train IS NULL").count() == 0


def test_list_drift_against_brute_force(spark):
    from marquee.operators.recommend import list_drift
    # Made-up lists: user 1 unchanged, user 2 one movie swapped, user 3 only in the first set.
    before = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 12), (3, 10), (3, 11)], "userId int, movieId int")
    after = spark.createDataFrame([(1, 11), (1, 10), (2, 10), (2, 13)], "userId int, movieId int")
    (users, overlap, changed), = list_drift(before, after, 2).collect()
    assert (users, changed) == (2, 1) and abs(overlap - 0.75) < 1e-12


def test_recommendation_drift_runs(spark, small_dir):
    (users, overlap, changed), = P.recommendation_drift(spark, small_dir).collect()
    assert users > 0 and 0.0 <= overlap <= 1.0 and 0 <= changed <= users


def test_hash_split_honours_fraction_and_seed(spark, small_dir):
    ratings = M.ratings(spark, small_dir)

    def share(**kwargs):
        return S.split_ratings(ratings, **kwargs).agg(F.avg(F.col("is_train").cast("int"))).first()[0]

    assert abs(share(train=0.5) - 0.5) < 0.1
    assert share(seed=1) != share(seed=2)


def test_presets_are_compared_on_the_same_rows(spark, mid_dir):
    rows = {r["preset"]: r for r in M.compare_training_presets(spark, mid_dir).collect()}
    assert {name: (r["rank"], r["iterations"]) for name, r in rows.items()} == {
        "quick": (10, 5), "standard": (20, 10), "full": (10, 10)}
    assert len({(r["scored_rows"], r["baseline_rmse"]) for r in rows.values()}) == 1
    assert min(r["rmse"] for r in rows.values()) < rows["full"]["baseline_rmse"]


def test_run_from_files_evaluates_its_model(spark, mid_dir):
    row, = P.train_evaluate_from_files(spark, mid_dir).collect()
    assert row["train_rows"] > row["test_rows"] >= row["scored_rows"] > 0
    assert math.isfinite(row["rmse"]) and math.isfinite(row["baseline_rmse"])
