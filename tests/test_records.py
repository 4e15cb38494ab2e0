"""Record jobs against DuckDB, plus hand-made edge cases and encode/parse round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import records as rec
from marquee.plans import records as P
from tests.conftest import DATA_DIR
from tests.oracle import assert_same, rows_of

CASES = [
    ("read_ratings_csv", P.read_ratings_csv, P.READ_RATINGS_CSV_SQL),
    ("parse_rating_lines", P.parse_rating_lines, P.PARSE_RATING_LINES_SQL),
    ("invalid_rating_lines", P.invalid_rating_lines, P.INVALID_RATING_LINES_SQL),
    ("read_movies_csv", P.read_movies_csv, P.READ_MOVIES_CSV_SQL),
    ("parse_movie_lines", P.parse_movie_lines, P.PARSE_MOVIE_LINES_SQL),
    ("invalid_movie_lines", P.invalid_movie_lines, P.INVALID_MOVIE_LINES_SQL),
    ("drop_header_lines", P.drop_header_lines, P.DROP_HEADER_LINES_SQL),
    ("decode_rating_messages", P.decode_rating_messages, P.DECODE_RATING_MESSAGES_SQL),
    ("invalid_topic_records", P.invalid_topic_records, P.INVALID_TOPIC_RECORDS_SQL),
    ("parse_score_requests", P.parse_score_requests, P.PARSE_SCORE_REQUESTS_SQL),
    ("drop_empty_messages", P.drop_empty_messages, P.DROP_EMPTY_MESSAGES_SQL),
    ("extract_user_ids", P.extract_user_ids, P.EXTRACT_USER_IDS_SQL),
    ("hourly_message_counts", P.hourly_message_counts, P.HOURLY_MESSAGE_COUNTS_SQL),
    ("encode_ratings", P.encode_ratings, P.ENCODE_RATINGS_SQL),
    ("ratings_from_store", P.ratings_from_store, P.RATINGS_FROM_STORE_SQL),
    ("movies_from_store", P.movies_from_store, P.MOVIES_FROM_STORE_SQL),
    ("training_triples", P.training_triples, P.TRAINING_TRIPLES_SQL),
    ("movie_report_from_files", P.movie_report_from_files, P.MOVIE_REPORT_FROM_FILES_SQL),
    ("cast_ratings", P.cast_ratings, P.CAST_RATINGS_SQL),
    ("quarantine_summary", P.quarantine_summary, P.QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_record_job_matches_sql(spark, scale, name, job, sql):
    root = f"{DATA_DIR}/{scale}"
    assert_same(job(spark, root), root, sql)


# Hand-made lines: made up for the test, covering each rule.
RATING_CASES = [
    ("7,20,4.5,1000", (7, 20, 4.5, 1000, None)),
    ("7,20,4.5,1000,", (7, 20, 4.5, 1000, None)),
    ("7,20,4.5,1000\r", (7, 20, 4.5, 1000, None)),
    ("7,20,4.5", (None, None, None, None, "field_count")),
    ("7,20,4.5,1000,9", (None, None, None, None, "field_count")),
    ("", (None, None, None, None, "field_count")),
    ("x,20,4.5,1000", (None, None, None, None, "bad_number")),
    ("7,,4.5,1000", (None, None, None, None, "bad_number")),
    ("7,20,n/a,1000", (None, None, None, None, "bad_number")),
    ("2147483648,20,4.5,1000", (None, None, None, None, "bad_number")),
    ("7;20;4.5;1000", (None, None, None, None, "field_count")),
    ("7, 20 ,4.5,1000", (7, 20, 4.5, 1000, None)),
    ("7,20,9.5,1000", (7, 20, 9.5, 1000, None)),
    ("7,20,1e0,1000", (7, 20, 1.0, 1000, None)),
    ("7,20,4.5d,1000", (None, None, None, None, "bad_number")),
    ("userId,movieId,rating,timestamp", (None, None, None, None, "header")),
]


def test_rating_rule_edge_cases(spark):
    lines = spark.createDataFrame([("f", i, t) for i, (t, _) in enumerate(RATING_CASES)],
                                  "source string, line_no bigint, line string")
    good = {r.line_no: (r.userId, r.movieId, r.rating, r.timestamp, None)
            for r in rec.read_ratings_lines(lines).collect()}
    bad = {r.line_no: r.reason for r in rec.invalid_rating_lines(lines).collect()}
    for i, (text, want) in enumerate(RATING_CASES):
        if want[4] is None:
            assert good.get(i) == want, text
        elif want[4] == "header":
            assert i not in good and i not in bad
        else:
            assert bad.get(i) == want[4], text
    nan = spark.createDataFrame([("f", 1, "7,20,NaN,1000")], "source string, line_no bigint, line string")
    (row,) = rec.parse_rating_lines(nan).collect()
    assert row.rating != row.rating


MOVIE_CASES = [
    ("1,Plain (1990),Drama", (1, "Plain (1990)", "Drama")),
    ('2,"Lamp, The (1991)",Drama', (2, "Lamp, The (1991)", "Drama")),
    ('3,"One, Two, Three (1992)",Drama', (3, "One, Two, Three (1992)", "Drama")),
    ('4,"Say ""Hi"" (1993)",Drama', (4, 'Say "Hi" (1993)', "Drama")),
    ("5,Wire (1994),Drama,", (5, "Wire (1994)", "Drama")),
    ("6,Été (1995),(no genres listed)", (6, "Été (1995)", "(no genres listed)")),
    ("7,Extra (1996),Drama,more", (7, "Extra (1996)", "Drama")),
    ("9,,Drama", (9, "", "Drama")),
    (" 10 ,Spaced (1997),Drama\r", (10, "Spaced (1997)", "Drama")),
    ("8,Short", "field_count"),
    ("8,Short,", "field_count"),
    ("", "field_count"),
    ("x,Bad (1997),Drama", "bad_number"),
]


def test_movie_rule_edge_cases(spark):
    lines = spark.createDataFrame([("f", i, t) for i, (t, _) in enumerate(MOVIE_CASES)],
                                  "source string, line_no bigint, line string")
    good = {r.line_no: (r.movieId, r.title, r.genres) for r in rec.read_movies_lines(lines).collect()}
    bad = {r.line_no: r.reason for r in rec.invalid_movie_lines(lines).collect()}
    for i, (text, want) in enumerate(MOVIE_CASES):
        if isinstance(want, tuple):
            assert good.get(i) == want, text
        else:
            assert bad.get(i) == want, text


def test_encode_parse_round_trip(spark, mid_dir):
    stored = spark.read.parquet(f"{mid_dir}/stored_ratings.parquet")
    enc = rec.encode_ratings(stored)
    lines = enc.select(F.col("id").alias("source"), F.lit(1).cast("bigint").alias("line_no"),
                       F.col("value").cast("string").alias("line"))
    back = rec.read_ratings_lines(lines).toDF("src", "n", "u", "m", "r", "t")
    orig = spark.read.parquet(f"{mid_dir}/stored_ratings.parquet")
    joined = back.join(orig, back.src == orig.id)
    assert joined.count() == orig.count()
    same_rating = (F.col("r") == F.col("rating")) | (F.isnan("r") & F.isnan("rating"))
    diff = joined.where((F.col("u") != F.col("user_id")) | (F.col("m") != F.col("movie_id"))
                        | ~same_rating | (F.col("t") != F.col("timestamp")))
    assert diff.count() == 0


def test_encode_movies_round_trip(spark, mid_dir):
    catalog = P.encode_movies(spark, mid_dir)
    lines = catalog.select(F.col("movieId").cast("string").alias("source"),
                           F.lit(1).cast("bigint").alias("line_no"), F.col("value").cast("string").alias("line"))
    back = {(r.movieId, r.title, r.genres) for r in rec.read_movies_lines(lines).collect()}
    want = {(r.movie_id, r.title, r.genres)
            for r in spark.read.parquet(f"{mid_dir}/movie_catalog.parquet").collect()}
    assert back == want
    assert all(r.value.endswith(b",") and r.key is None for r in catalog.collect())


def test_to_store_ids_are_fresh_uuids(spark, small_dir):
    out = P.ratings_to_store(spark, small_dir)
    rows = out.collect()
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and all(len(i) == 36 and i[14] == "4" for i in ids)
    assert len(rows) == P.parse_rating_lines(spark, small_dir).count()
    movies = P.movies_to_store(spark, small_dir).drop("id")
    assert movies.columns == ["movie_id", "title", "genres"]
    assert sorted(rows_of(movies)) == sorted(rows_of(P.parse_movie_lines(spark, small_dir)))


def test_fail_mode_stops_at_invalid_line(spark):
    # Made-up lines: one header, one valid, one invalid.
    lines = spark.createDataFrame([("f", 1, "userId,movieId,rating,timestamp"), ("f", 2, "1,2,3.0,4"),
                                   ("f", 3, "1,2,x,4")], "source string, line_no bigint, line string")
    with pytest.raises(Exception, match="Invalid record: 1,2,x,4"):
        rec.parse_rating_lines(lines, on_error="fail").collect()
    ok = lines.where("line_no < 3")
    assert [tuple(r) for r in rec.parse_rating_lines(ok, on_error="fail").collect()] == [(1, 2, 3.0, 4)]


def test_cast_ratings_by_name(spark):
    df = spark.createDataFrame([("4.5", "5", "3", "99"), ("x", "5", "3", "99")],
                               "rating string, userId string, movieId string, timestamp string")
    assert [tuple(r) for r in rec.cast_ratings(df).collect()] == [(5, 3, 4.5, 99), (5, 3, None, 99)]
