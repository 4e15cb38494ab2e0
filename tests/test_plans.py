"""Physical plans: relational jobs stay in the JVM, prune columns and push filters to the scan."""

from __future__ import annotations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from marquee.operators import records as rec
from marquee.plans import models as M
from marquee.plans import records as R
from marquee.plans import reports as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    P.movie_rating_report, P.movie_rating_stats, P.user_activity, P.user_favorites, P.dataset_summary,
    P.rerated_pairs, R.parse_rating_lines, R.invalid_topic_records, R.parse_movie_lines, R.encode_movies,
    M.predict_ratings, M.holdout_rmse, M.split_sizes,
])
def test_no_python_in_relational_jobs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(P.user_high_ratings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(rating), EqualTo(user_id,68)" in plan
    stats = _plan(P.movie_rating_stats(spark, small_dir))
    assert "ReadSchema: struct<user_id:int,movie_id:int,rating:double>" in stats


TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r\x00"),
               max_size=40)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), TEXT, TEXT), min_size=1, max_size=30))
@example([(0, "", ""), (1, 'Say "Hi", ok', " a|b "), (2, "Été, L'", "x,y")])
def test_movie_encoding_round_trips(spark, rows):
    # Made-up movies with arbitrary titles and genres: commas, quotes and non-ASCII included.
    movies = spark.createDataFrame(rows, "movieId int, title string, genres string")
    encoded = rec.encode_movies(movies).selectExpr("CAST(movieId AS STRING) AS source", "0L AS line_no",
                                                   "CAST(value AS STRING) AS line")
    back = sorted(tuple(r) for r in rec.parse_movie_lines(encoded).collect())
    want = sorted(rows)
    # A record that is exactly the header text is skipped by rule; none can arise from an int id.
    assert back == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-2**31, 2**31 - 1), st.integers(-2**31, 2**31 - 1),
                          st.floats(allow_nan=True, allow_infinity=True), st.integers(-2**63, 2**63 - 1)),
                min_size=1, max_size=30))
def test_rating_encoding_round_trips(spark, rows):
    ratings = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)],
                                    "id string, user_id int, movie_id int, rating double, timestamp bigint")
    encoded = rec.encode_ratings(ratings).selectExpr("id AS source", "0L AS line_no", "CAST(value AS STRING) AS line")
    back = {r.source: (r.userId, r.movieId, r.rating, r.timestamp) for r in rec.read_ratings_lines(encoded).collect()}
    assert len(back) == len(rows)
    for i, (u, m, x, t) in enumerate(rows):
        bu, bm, bx, bt = back[str(i)]
        assert (bu, bm, bt) == (u, m, t)
        assert (bx != bx and x != x) or bx == x
