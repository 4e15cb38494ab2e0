"""Record jobs over the raw-line and message tables: parse, audit, decode and encode."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, session
from marquee.operators import analytics as A
from marquee.operators import records as rec
from marquee.sources import tables as tbl
from marquee.sources import versions

# Check SQL (DuckDB) pieces for the record rules. ``text`` is the record after one
# trailing CR (file lines only) and all trailing commas are dropped.
_INT = "'[+-]?[0-9]+'"
_DBL = "'[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)'"


def _int_ok(f: str, kind: str = "INTEGER") -> str:
    return f"(regexp_full_match(trim({f}), {_INT}) AND TRY_CAST(trim({f}) AS {kind}) IS NOT NULL)"


def _rating_rule_sql(source: str, keep: str, text: str) -> str:
    """Rows of ``source`` with columns ``keep``, the parsed fields and ``reason``."""
    p = [f"p[{i}]" for i in range(1, 5)]
    bad = (f"NOT ({_int_ok(p[0])} AND {_int_ok(p[1])} AND regexp_full_match(trim({p[2]}), {_DBL}) "
           f"AND {_int_ok(p[3], 'BIGINT')})")
    return f"""
    SELECT {keep}, text,
      CASE WHEN text = 'userId,movieId,rating,timestamp' THEN 'header'
           WHEN len(p) <> 4 THEN 'field_count'
           WHEN {bad} THEN 'bad_number' END AS reason,
      TRY_CAST(trim({p[0]}) AS INTEGER) AS userId, TRY_CAST(trim({p[1]}) AS INTEGER) AS movieId,
      TRY_CAST(trim({p[2]}) AS DOUBLE) AS rating, TRY_CAST(trim({p[3]}) AS BIGINT) AS timestamp
    FROM (SELECT *, string_split(text, ',') AS p FROM (SELECT *, {text} AS text FROM {source}))"""


def _movie_rule_sql(source: str, keep: str, text: str) -> str:
    """Rows of ``source`` with columns ``keep``, RFC 4180 fields and ``reason``."""
    unquote = ("lambda f: CASE WHEN len(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
               "THEN replace(substr(f, 2, len(f) - 2), '\"\"', '\"') ELSE f END")
    split = "regexp_extract_all(text, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"
    return f"""
    SELECT {keep}, text,
      CASE WHEN text = 'movieId,title,genres' THEN 'header'
           WHEN len(p) < 3 THEN 'field_count'
           WHEN NOT {_int_ok('p[1]')} THEN 'bad_number' END AS reason,
      TRY_CAST(trim(p[1]) AS INTEGER) AS movieId, p[2] AS title, p[3] AS genres
    FROM (SELECT *, list_transform({split}, {unquote}) AS p
          FROM (SELECT *, {text} AS text FROM {source}))"""


_LINE_TEXT = r"regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '')"
_MSG_TEXT = "regexp_replace(coalesce(decode(value), ''), ',+$', '')"


READ_RATINGS_CSV_SQL = f"""
SELECT source, line_no, userId, movieId, rating, timestamp
FROM ({_rating_rule_sql('rating_lines', 'source, line_no, line', _LINE_TEXT)}) WHERE reason IS NULL
"""


def read_ratings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings lines with their file and line number."""
    return rec.read_ratings_lines(tbl.rating_lines(spark, root))


PARSE_RATING_LINES_SQL = f"""
SELECT userId, movieId, rating, timestamp
FROM ({_rating_rule_sql('rating_lines', 'source, line_no, line', _LINE_TEXT)}) WHERE reason IS NULL
"""


def parse_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw ratings CSV lines to typed ratings, headers and invalid lines dropped."""
    return rec.parse_rating_lines(tbl.rating_lines(spark, root))


INVALID_RATING_LINES_SQL = f"""
SELECT source, line_no, line, reason
FROM ({_rating_rule_sql('rating_lines', 'source, line_no, line', _LINE_TEXT)})
WHERE reason IS NOT NULL AND reason <> 'header'
"""


def invalid_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the ratings files: rejected lines with the reason."""
    return rec.invalid_rating_lines(tbl.rating_lines(spark, root))


READ_MOVIES_CSV_SQL = f"""
SELECT source, line_no, movieId, title, genres
FROM ({_movie_rule_sql('movie_lines', 'source, line_no, line', _LINE_TEXT)}) WHERE reason IS NULL
"""


def read_movies_csv(spark: SparkSession, root: str) -> DataFrame:
    """Valid movies lines with their file and line number, titles unquoted."""
    return rec.read_movies_lines(tbl.movie_lines(spark, root))


PARSE_MOVIE_LINES_SQL = f"""
SELECT movieId, title, genres
FROM ({_movie_rule_sql('movie_lines', 'source, line_no, line', _LINE_TEXT)}) WHERE reason IS NULL
"""


def parse_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw movies CSV lines to typed movies."""
    return rec.parse_movie_lines(tbl.movie_lines(spark, root))


INVALID_MOVIE_LINES_SQL = f"""
SELECT source, line_no, line, reason
FROM ({_movie_rule_sql('movie_lines', 'source, line_no, line', _LINE_TEXT)})
WHERE reason IS NOT NULL AND reason <> 'header'
"""


def invalid_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the movies files: rejected lines with the reason."""
    return rec.invalid_movie_lines(tbl.movie_lines(spark, root))


DROP_HEADER_LINES_SQL = r"""
SELECT source, line_no, line FROM rating_lines
WHERE regexp_replace(line, '\r$', '') <> 'userId,movieId,rating,timestamp'
"""


def drop_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ratings lines without the exact header lines."""
    return rec.drop_header_lines(tbl.rating_lines(spark, root))


_RATINGS_MESSAGES = "(SELECT * FROM topic_messages WHERE topic = 'ratings')"

DECODE_RATING_MESSAGES_SQL = f"""
SELECT partition, "offset", userId, movieId, rating, timestamp
FROM ({_rating_rule_sql(_RATINGS_MESSAGES, 'partition, "offset"', _MSG_TEXT)}) WHERE reason IS NULL
"""


def decode_rating_messages(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings-topic messages as typed ratings."""
    return rec.decode_rating_messages(tbl.topic_messages(spark, root))


_MOVIES_MESSAGES = "(SELECT * FROM topic_messages WHERE topic = 'movies')"

DECODE_MOVIE_MESSAGES_SQL = f"""
SELECT partition, "offset", movieId, title, genres
FROM ({_movie_rule_sql(_MOVIES_MESSAGES, 'partition, "offset"', _MSG_TEXT)}) WHERE reason IS NULL
"""

INVALID_TOPIC_RECORDS_SQL = f"""
SELECT topic, partition, "offset", coalesce(decode(value), '') AS line, reason FROM (
  SELECT topic, partition, "offset", value, reason
  FROM ({_rating_rule_sql(_RATINGS_MESSAGES, 'topic, partition, "offset", value', _MSG_TEXT)})
  UNION ALL
  SELECT topic, partition, "offset", value, reason
  FROM ({_movie_rule_sql("(SELECT * FROM topic_messages WHERE topic = 'movies')",
                         'topic, partition, "offset", value', _MSG_TEXT)}))
WHERE reason IS NOT NULL AND reason <> 'header'
"""


def invalid_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Audit of both topics: rejected messages with the reason."""
    return rec.invalid_topic_records(tbl.topic_messages(spark, root))


PARSE_SCORE_REQUESTS_SQL = f"""
SELECT partition, "offset", TRY_CAST(trim(p[1]) AS INTEGER) AS userId,
       TRY_CAST(trim(p[2]) AS INTEGER) AS movieId, TRY_CAST(trim(p[4]) AS BIGINT) AS timeStamp
FROM (SELECT *, string_split(coalesce(decode(value), ''), ',') AS p FROM {_RATINGS_MESSAGES})
WHERE len(p) >= 4 AND {_int_ok('p[1]')} AND {_int_ok('p[2]')} AND {_int_ok('p[4]', 'BIGINT')}
"""


def parse_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests (user, movie, time) from ratings messages."""
    return rec.parse_score_requests(tbl.topic_messages(spark, root))


DROP_EMPTY_MESSAGES_SQL = f"""
SELECT partition, "offset", decode(value) AS line FROM {_RATINGS_MESSAGES}
WHERE value IS NOT NULL AND octet_length(value) > 0
"""


def drop_empty_messages(spark: SparkSession, root: str) -> DataFrame:
    """Ratings messages with a non-empty payload."""
    return rec.drop_empty_messages(tbl.topic_messages(spark, root))


EXTRACT_USER_IDS_SQL = f"""
SELECT partition, "offset", TRY_CAST(trim(f) AS INTEGER) AS userId,
       'userId: ' || CAST(TRY_CAST(trim(f) AS INTEGER) AS VARCHAR) AS label
FROM (SELECT *, split_part(decode(value), ',', 1) AS f FROM {_RATINGS_MESSAGES}
      WHERE value IS NOT NULL AND octet_length(value) > 0)
WHERE {_int_ok('f')}
"""


def extract_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Labelled user id of every non-empty ratings message."""
    return rec.extract_user_ids(tbl.topic_messages(spark, root))


HOURLY_MESSAGE_COUNTS_SQL = f"""
SELECT topic, hour, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS valid FROM (
  SELECT topic, date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour, reason
  FROM ({_rating_rule_sql(_RATINGS_MESSAGES, 'topic, timestamp', _MSG_TEXT)})
  UNION ALL
  SELECT topic, date_trunc('hour', timestamp AT TIME ZONE 'UTC'), reason
  FROM ({_movie_rule_sql("(SELECT * FROM topic_messages WHERE topic = 'movies')", 'topic, timestamp', _MSG_TEXT)})
  UNION ALL
  SELECT topic, date_trunc('hour', timestamp AT TIME ZONE 'UTC'), 'other' FROM topic_messages
  WHERE topic NOT IN ('ratings', 'movies'))
GROUP BY topic, hour
"""


def hourly_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages and valid messages per topic and broker hour."""
    return rec.hourly_message_counts(tbl.topic_messages(spark, root))


ENCODE_RATINGS_SQL = """
SELECT id, NULL::BLOB AS key,
       encode(user_id || ',' || movie_id || ',' ||
              CASE WHEN NOT isfinite(rating) AND NOT isinf(rating) THEN 'NaN' ELSE CAST(rating AS VARCHAR) END
              || ',' || timestamp) AS value
FROM stored_ratings
"""


def encode_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratings as ratings-topic message values."""
    return rec.encode_ratings(tbl.stored_ratings(spark, root))


def _csv_field_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END")


ENCODE_MOVIES_SQL = f"""
SELECT movie_id AS movieId, NULL::BLOB AS key,
       encode(movie_id || ',' || {_csv_field_sql('title')} || ',' ||
              CASE WHEN genres = '' THEN '""' ELSE {_csv_field_sql('genres')} END || ',') AS value
FROM movie_catalog
"""


def encode_movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue movies as movies-topic message values, each ending in a comma."""
    return rec.encode_movies(tbl.movie_catalog(spark, root)).select(
        F.col("movieId").cast("bigint").alias("movieId"), "key", "value")


RATINGS_FROM_STORE_SQL = """
SELECT user_id AS userId, movie_id AS movieId, rating, timestamp FROM stored_ratings
"""


def ratings_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored ratings in the canonical four-column shape."""
    return rec.ratings_from_store(tbl.stored_ratings(spark, root))


MOVIES_FROM_STORE_SQL = "SELECT movie_id AS movieId, title, genres FROM stored_movies"


def movies_from_store(spark: SparkSession, root: str) -> DataFrame:
    """Stored movies in the canonical three-column shape."""
    return rec.movies_from_store(tbl.stored_movies(spark, root))


def ratings_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Parsed ratings lines with fresh record ids in the stored layout."""
    return rec.ratings_to_store(rec.parse_rating_lines(tbl.rating_lines(spark, root)))


def movies_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Parsed movies lines with fresh record ids in the stored layout."""
    return rec.movies_to_store(rec.parse_movie_lines(tbl.movie_lines(spark, root)))


TRAINING_TRIPLES_SQL = """
SELECT user_id AS userId, movie_id AS movieId, rating FROM stored_ratings WHERE isfinite(rating)
"""


def training_triples(spark: SparkSession, root: str) -> DataFrame:
    """Finite stored ratings as the matrix cells to factorise."""
    return rec.training_triples(rec.ratings_from_store(tbl.stored_ratings(spark, root)))


MOVIE_REPORT_FROM_FILES_SQL = f"""
WITH r AS (SELECT userId, movieId, rating
           FROM ({_rating_rule_sql('rating_lines', 'source, line_no, line', _LINE_TEXT)}) WHERE reason IS NULL),
m AS (SELECT movieId, title
      FROM ({_movie_rule_sql('movie_lines', 'source, line_no, line', _LINE_TEXT)}) WHERE reason IS NULL),
s AS (SELECT movieId, max(rating) AS maxr, min(rating) AS minr, count(DISTINCT userId) AS cntu
      FROM r GROUP BY movieId)
SELECT s.movieId, m.title, s.maxr, s.minr, s.cntu FROM s JOIN m ON m.movieId = s.movieId
ORDER BY cntu DESC, movieId
"""


def movie_report_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The audience report computed straight from the raw ratings and movies lines.

    A movie id on several valid movie lines appears once per line.
    """
    ratings = rec.parse_rating_lines(tbl.rating_lines(spark, root))
    movies = rec.parse_movie_lines(tbl.movie_lines(spark, root))
    return A.movie_rating_report(ratings, movies)


QUARANTINE_SUMMARY_SQL = f"""
WITH r AS ({_rating_rule_sql('rating_lines', 'source, line_no, line', _LINE_TEXT)}),
m AS ({_movie_rule_sql('movie_lines', 'source, line_no, line', _LINE_TEXT)}),
both_kinds AS (SELECT 'ratings' AS kind, source, reason FROM r UNION ALL SELECT 'movies', source, reason FROM m)
SELECT b.kind, b.source, b.reason, count(*) AS rejected, any_value(t.lines) AS lines
FROM both_kinds b JOIN (SELECT kind, source, count(*) AS lines FROM both_kinds
                        WHERE reason IS NULL OR reason <> 'header' GROUP BY kind, source) t
  ON t.kind = b.kind AND t.source = b.source
WHERE b.reason IS NOT NULL AND b.reason <> 'header'
GROUP BY b.kind, b.source, b.reason
"""


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected ratings and movies lines per file and reason, with each file's line count."""
    return rec.quarantine_summary(tbl.rating_lines(spark, root), tbl.movie_lines(spark, root))


CAST_RATINGS_SQL = r"""
WITH data AS (
  SELECT source, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM rating_lines
  WHERE regexp_replace(line, '\r$', '') NOT IN ('', 'userId,movieId,rating,timestamp')),
trimmed AS (
  SELECT source, line_no, trim(f[1], ' ') AS u, trim(f[2], ' ') AS m, trim(f[3], ' ') AS r, trim(f[4], ' ') AS t
  FROM data)
SELECT source, line_no,
       CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN try_cast(u AS INTEGER) END AS userId,
       CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN try_cast(m AS INTEGER) END AS movieId,
       CASE WHEN regexp_full_match(r, '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
            THEN try_cast(r AS DOUBLE) END AS rating,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS BIGINT) END AS timestamp
FROM trimmed
"""


def cast_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every ratings data line with its fields typed one by one, null where one does not convert."""
    return rec.cast_ratings(rec.ratings_as_text(tbl.rating_lines(spark, root)))


REMOVE_REPEATED_LOADS_SQL = """
SELECT min(id) AS id, user_id, movie_id, rating, timestamp FROM stored_ratings
GROUP BY user_id, movie_id, rating, timestamp
"""


def replace_without_repeats(stored: DataFrame, table: str) -> tuple[DataFrame, int]:
    """Replace the table at ``table`` by the records of ``stored``, each once; also tells how many rows went.

    Readers see the repaired table only when it is complete (``sources.versions``).
    """
    before = stored.count()
    repaired = versions.replace(rec.one_of_each_record(stored), table)
    return repaired, before - repaired.count()


def remove_repeated_loads(spark: SparkSession, root: str) -> DataFrame:
    """The stored ratings with each record once, after some files were loaded twice."""
    repaired, removed = replace_without_repeats(tbl.stored_ratings(spark, root),
                                                session.table_path(spark, "stored_ratings"))
    print(f"removed {removed} repeated ratings")
    return repaired


ERASED_USERS = (schemas.EXAMPLE_USER,)


def _erase_count_sql(table: str, erased: str) -> str:
    return (f"SELECT '{table}' AS table_name, count_if(coalesce({erased}, false)) AS removed, "
            f"count(*) - count_if(coalesce({erased}, false)) AS kept FROM {table}")


ERASE_USERS_SQL = " UNION ALL ".join([
    *[_erase_count_sql(name, f"{column} = {schemas.EXAMPLE_USER}") for name, column in (
        ("stored_ratings", "user_id"), ("rec_requests", "user_id"), ("user_factors", "id"), ("saved_user_factors", "id"))],
    _erase_count_sql("rating_lines", r"try_cast(regexp_extract(line, '^\s*([+-]?[0-9]+)\s*([,;]|$)', 1) AS HUGEINT) = "
                     f"{schemas.EXAMPLE_USER}")])


def erase_users(spark: SparkSession, root: str) -> DataFrame:
    """Remove the users who asked to be forgotten from every table that holds their rows.

    Each table is replaced as a whole; returns the removed and kept rows of each. Replaced versions still
    hold the erased rows until the storage's own rules remove them, so those rules set the time by which
    an erasure is final.
    """
    counts = []
    for name in rec.USER_OF_ROW:
        table = tbl.read_table(spark, root, name)
        erased = rec.belongs_to(name, ERASED_USERS)
        versions.replace(table.where(~erased), session.table_path(spark, name))
        counts.append(table.agg(F.count_if(erased).alias("removed"), F.count_if(~erased).alias("kept")).select(
            F.lit(name).alias("table_name"), "removed", "kept"))
    return reduce(DataFrame.unionByName, counts)
