"""Scoring, split and top-k jobs against brute-force DuckDB SQL over the same tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.models.factors import from_tables
from marquee.operators import topk
from marquee.plans import models as M


def _brute(q, c, k):
    out = []
    for qi, qf in q:
        scores = sorted(((-float(np.float32(sum(np.float32(a) * np.float32(b) for a, b in zip(qf, cf)))), ci)
                         for ci, cf in c))
        # sequential float accumulation, as the job does
        ranked = []
        for ci, cf in c:
            acc = np.float32(qf[0]) * np.float32(cf[0])
            for a, b in zip(qf[1:], cf[1:]):
                acc = np.float32(acc + np.float32(a) * np.float32(b))
            ranked.append((-float(acc), ci))
        ranked.sort()
        out += [(qi, r + 1, ci, -s) for r, (s, ci) in enumerate(ranked[:k])]
        assert len(scores) == len(ranked)
    return sorted(out)


@pytest.mark.parametrize("broadcast_bytes,query_block,candidate_block",
                         [(64 << 20, 8, 7), (0, 8, 7), (0, 4, 20)])
def test_top_k_ties_and_blocks(spark, broadcast_bytes, query_block, candidate_block):
    # Made-up factors with many exact ties and several blocks on both sides.
    rng = np.random.default_rng(3)
    q = [(i, [float(x) for x in rng.integers(-2, 3, 3)]) for i in range(37)]
    q.append((37, [0.0, 0.0, 0.0]))  # ties with every candidate
    c = [(100 + j, [float(x) for x in rng.integers(-2, 3, 3)]) for j in range(53)]
    qdf = spark.createDataFrame(q, "id int, features array<float>")
    cdf = spark.createDataFrame(c, "id int, features array<float>")
    got = topk.top_k(qdf, cdf, 4, 3, query_block=query_block, candidate_block=candidate_block,
                     max_broadcast_bytes=broadcast_bytes)
    rows = sorted((r.qid, r.rank, r.cid, float(r.score)) for r in got.collect())
    assert rows == _brute(q, c, 4)
    assert not broadcast_bytes or "Sort" not in got._jdf.queryExecution().executedPlan().toString()


def test_top_k_by_length_equals_broadcast(spark):
    """Made-up vectors of very different lengths, with candidates to skip; no sort moves a vector."""
    rng = np.random.default_rng(1)
    q = [(i, [float(x) for x in rng.normal(size=4)], [int(x) for x in rng.integers(0, 3000, 9)]) for i in range(300)]
    c = [(i, [float(x) for x in rng.normal(size=4) * rng.exponential()]) for i in range(3000)]
    qdf = spark.createDataFrame(q, "id int, features array<float>, skip array<int>")
    cdf = spark.createDataFrame(c, "id int, features array<float>")
    got = topk.top_k(qdf, cdf, 5, 4, query_block=50, candidate_block=100, max_broadcast_bytes=0)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, topk.top_k(qdf, cdf, 5, 4).collect()))
    sorts = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "Sort [" in line]
    assert sorts and all("Sort [qid" in line for line in sorts)


def test_search_has_no_cost_for_most_of_many_candidates(monkeypatch):
    numbers = np.random.default_rng(4)
    q = numbers.normal(size=(200, 8)).astype(np.float32)
    bounded, bounds = [], topk.Search.bounds
    monkeypatch.setattr(topk.Search, "bounds", lambda *args: (found := bounds(*args), bounded.append(found.size))[0])
    sizes = []
    for n in (40_000, 240_000):
        bounded.clear()
        topk.best_of(topk.cells_of(np.arange(n), numbers.normal(size=(n, 8)).astype(np.float32)), q, 5)
        sizes.append(sum(bounded))
    assert sizes[1] < 3 * sizes[0]


def test_top_k_scores_few_of_many_candidates(monkeypatch):
    rng = np.random.default_rng(5)
    c, q = (rng.uniform(-1, 1, (n, 4)).astype(np.float32) for n in (50_000, 200))
    looked, look = [], topk.Search.look
    monkeypatch.setattr(topk.Search, "look", lambda self, cell, rows: (looked.append(len(rows)), look(self, cell, rows)))
    skip = [rng.integers(0, 50_000, 2_000) for _ in q]
    rows, ids, scores, ranks = topk.Search(topk.cells_of(np.arange(50_000), c), q, 5, skip).run()
    assert sum(looked) * topk.CELL < 0.1 * len(q) * len(c)
    for i, vector in enumerate(q):
        every = topk.pair_scores(np.broadcast_to(vector, c.shape), c)
        every[skip[i]] = -np.inf
        best = np.lexsort((np.arange(50_000), -every))[:5]
        assert ids[rows == i].tolist() == best.tolist() and scores[rows == i].tolist() == every[best].tolist()


def test_top_k_looks_far_from_the_mean_of_the_candidates(monkeypatch):
    """Made-up vectors in ten dimensions that have much in common, and one that is not finite."""
    rng = np.random.default_rng(6)
    c, q = (rng.normal(size=(n, 10)).astype(np.float32) for n in (50_000, 100))
    c[:, 0] += 7
    c[:, 1] = 2
    c[17, 3] = np.nan
    looked, look = [], topk.Search.look
    monkeypatch.setattr(topk.Search, "look", lambda self, cell, rows: (looked.append(len(rows)), look(self, cell, rows)))
    monkeypatch.setattr(topk, "BOUNDS", 10_000)  # several parts
    rows, ids, scores, ranks = topk.best_of(topk.cells_of(np.arange(50_000), c), q, 5)
    assert sum(looked) * topk.CELL < 0.3 * len(q) * len(c)
    for i, vector in enumerate(q):
        every = np.nan_to_num(topk.pair_scores(np.broadcast_to(vector, c.shape), c), nan=-np.inf)
        best = np.lexsort((np.arange(50_000), -every))[:5]
        assert ids[rows == i].tolist() == best.tolist() and ranks[rows == i].tolist() == [1, 2, 3, 4, 5]


def test_top_k_fewer_candidates_than_k(spark):
    qdf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "id int, features array<float>")
    cdf = spark.createDataFrame([(7, [1.0, 1.0])], "id int, features array<float>")
    rows = sorted(tuple(r) for r in topk.top_k(qdf, cdf, 3, 2).collect())
    assert rows == [(1, 1, 7, 1.0), (2, 1, 7, 1.0)]


def test_answer_requests_without_model_is_empty(spark, small_dir):
    from marquee.operators.recommend import answer_requests
    req = spark.read.parquet(f"{small_dir}/rec_requests.parquet")
    out = answer_requests(req, None, 10)
    assert out.count() == 0 and out.columns == ["request_id", "userId", "rank", "movieId", "score"]


def test_unknown_user_gets_no_rows(spark, small_dir):
    from marquee.operators.recommend import recommend_for_users
    model = M.factor_model(spark, small_dir)
    wanted = spark.createDataFrame([(-5,), (-5,)], "userId int")
    assert recommend_for_users(model, wanted, 5).count() == 0


def test_salted_join_equals_plain_join(spark, small_dir):
    from marquee.operators.joins import join_dimension
    ratings = M.ratings(spark, small_dir)
    users = spark.read.parquet(f"{small_dir}/user_factors.parquet").select(
        F.col("id").cast("int").alias("_uid"), "features")
    salted = join_dimension(ratings, users, "userId", "_uid", "left", max_broadcast_bytes=0, hot=[0])
    plain = ratings.join(users, ratings.userId == users._uid, "left")
    cols = ["userId", "movieId", "rating", "timestamp", "_uid"]
    assert sorted(map(tuple, salted.select(cols).collect()), key=repr) == \
        sorted(map(tuple, plain.select(cols).collect()), key=repr)


def test_factor_model_rank_read_from_rows(spark, small_dir):
    model = from_tables(spark.read.parquet(f"{small_dir}/user_factors.parquet"),
                        spark.read.parquet(f"{small_dir}/movie_factors.parquet"))
    assert model.rank == 10


def test_hot_key_detection_finds_the_guest_account(spark, mid_dir):
    from marquee.operators.joins import hot_keys
    ratings = M.ratings(spark, mid_dir)
    hot = hot_keys(ratings, "userId", share=0.05, sample_fraction=0.5)
    assert 0 in hot and len(hot) <= 20


def test_salted_join_with_detected_keys_equals_plain_join(spark, mid_dir):
    from marquee.operators.joins import join_dimension
    ratings = M.ratings(spark, mid_dir)
    movies = spark.read.parquet(f"{mid_dir}/movie_factors.parquet").select(
        F.col("id").cast("int").alias("_mid"), "features")
    salted = join_dimension(ratings, movies, "movieId", "_mid", "inner", max_broadcast_bytes=0, salt_buckets=4)
    plain = ratings.join(movies, ratings.movieId == movies._mid, "inner")
    cols = ["userId", "movieId", "rating", "timestamp", "_mid"]
    assert salted.count() == plain.count()
    assert salted.select(cols).exceptAll(plain.select(cols)).count() == 0


def test_costly_fact_join_on_the_shuffle_path(spark, small_dir):
    from marquee.operators.joins import join_dimension
    from marquee.operators.recommend import recommend_for_all_users
    model = M.factor_model(spark, small_dir)
    catalog = spark.read.parquet(f"{small_dir}/movie_catalog.parquet").select(
        F.col("movie_id").cast("int").alias("_mid"), "title", "genres")
    recs = recommend_for_all_users(model, 5)
    shuffled = join_dimension(recs, catalog, "movieId", "_mid", "left", max_broadcast_bytes=0,
                              fact_is_costly=True)
    plain = recs.join(catalog, recs.movieId == catalog._mid, "left")
    cols = ["userId", "rank", "movieId", "score", "title", "genres"]
    assert sorted(map(tuple, shuffled.select(cols).collect())) == sorted(map(tuple, plain.select(cols).collect()))
