"""Exploratory reports against DuckDB over the same tables."""

from __future__ import annotations

import json

import pytest

from marquee.plans import pipeline
from marquee.plans import reports as P
from tests.oracle import assert_same, rows_of, sql_rows

CASES = [
    ("movie_rating_report", P.movie_rating_report, P.MOVIE_RATING_REPORT_SQL, True),
    ("movie_rating_stats", P.movie_rating_stats, P.MOVIE_RATING_STATS_SQL, False),
    ("movies_by_audience", P.movies_by_audience, P.MOVIES_BY_AUDIENCE_SQL, False),
    ("user_activity", P.user_activity, P.USER_ACTIVITY_SQL, False),
    ("most_active_users", P.most_active_users, P.MOST_ACTIVE_USERS_SQL, True),
    ("user_high_ratings", P.user_high_ratings, P.USER_HIGH_RATINGS_SQL, False),
    ("user_favorites", P.user_favorites, P.USER_FAVORITES_SQL, False),
    ("dataset_summary", P.dataset_summary, P.DATASET_SUMMARY_SQL, False),
    ("table_counts", P.table_counts, P.TABLE_COUNTS_SQL, False),
    ("duplicate_stored_movies", P.duplicate_stored_movies, P.DUPLICATE_STORED_MOVIES_SQL, False),
    ("duplicate_rating_records", P.duplicate_rating_records, P.DUPLICATE_RATING_RECORDS_SQL, False),
    ("rerated_pairs", P.rerated_pairs, P.RERATED_PAIRS_SQL, False),
    ("genre_audience", P.genre_audience, P.GENRE_AUDIENCE_SQL, False),
    ("sql_over_views", P.sql_over_views, P.SQL_OVER_VIEWS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, mid_dir, name, job, sql, ordered):
    assert_same(job(spark, mid_dir), mid_dir, sql, ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_rows(spark, name, job, sql, ordered):
    from tests.conftest import DATA_DIR
    odd = f"{DATA_DIR}/odd"
    assert_same(job(spark, odd), odd, sql, ordered)


def test_preview_rows_are_table_rows(spark, small_dir):
    got = rows_of(P.preview_rows(spark, small_dir))
    table = set(sql_rows(small_dir, "SELECT * FROM stored_ratings"))
    assert len(got) == 20 and len(set(got)) == 20 and set(got) <= table


def test_approx_movie_audience_within_bounds(spark, mid_dir):
    got = dict(rows_of(P.approx_movie_audience(spark, mid_dir)))
    exact = dict(sql_rows(mid_dir, "SELECT movie_id, count(DISTINCT user_id) FROM stored_ratings GROUP BY 1"))
    assert set(got) == set(exact)
    close = sum(abs(got[m] - e) <= 0.10 * e for m, e in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[m] - e) <= 0.25 * e + 2 for m, e in exact.items())


def test_approx_summary_and_quantiles(spark, mid_dir):
    (n, u, m), = rows_of(P.approx_dataset_summary(spark, mid_dir))
    (en, eu, em), = sql_rows(mid_dir, P.DATASET_SUMMARY_SQL)
    assert n == en and abs(u - eu) <= 0.05 * eu and abs(m - em) <= 0.05 * em
    (users, p50, p90, p99), = rows_of(P.approx_activity_quantiles(spark, mid_dir))
    cnts = sorted(c for _, c in sql_rows(mid_dir, P.USER_ACTIVITY_SQL))
    assert users == len(cnts)
    for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
        target = q * len(cnts)
        ranks = [i for i, c in enumerate(cnts, 1) if c == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(cnts) + 1


def test_sql_over_registered_views_matches_the_report(spark, mid_dir):
    from marquee.operators import records as rec
    from marquee.sources import tables as tbl
    tbl.register_views(rec.ratings_from_store(tbl.stored_ratings(spark, mid_dir)), tbl.movie_catalog(spark, mid_dir),
                       prefix="t_")
    sql = spark.sql("""
        SELECT s.movieId, m.title, s.maxr, s.minr, s.cntu
        FROM (SELECT movieId, max(rating) AS maxr, min(rating) AS minr, count(DISTINCT userId) AS cntu
              FROM t_ratings GROUP BY movieId) s JOIN t_movies m ON m.movieId = s.movieId
        ORDER BY cntu DESC, movieId""")
    assert rows_of(sql) == rows_of(P.movie_rating_report(spark, mid_dir))


def test_exploratory_report_keeps_each_order(spark, small_dir):
    found = {}
    for r in pipeline.exploratory_report(spark, small_dir).orderBy("section", "position").collect():
        found.setdefault(r.section, []).append((r.position, json.loads(r.record)))
    for rows in found.values():
        assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
    audience = [r for _, r in found["audience"]]
    assert [r["movieId"] for r in audience] == [
        r.movieId for r in P.movie_rating_report(spark, small_dir).collect()]
    active = [(r["userId"], r["cnt"]) for _, r in found["most_active"]]
    assert active == [
        (r.userId, r.cnt) for r in P.most_active_users(spark, small_dir).collect()]
    assert len(found["summary"]) == 1 and found["favorites"]
