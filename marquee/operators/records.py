"""Record jobs: raw lines and messages to typed rows, audits, encoders and store shapes.

Each job applies a rule from ``functions.records`` to a whole table of lines or messages.
Valid records come out typed; ``invalid_*`` jobs list the rejects with a reason so that bad
input is quarantined rather than silently lost. Nothing here collects data or calls Python:
the rules are column expressions, evaluated in generated code next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions import records as R


def evaluated_once(df: DataFrame, name: str, record) -> DataFrame:
    """``df`` with struct column ``name`` = ``record``, computed once per row.

    Filter such frames with ``rows_where``. A filter over a plain projection is pushed below
    it with the projection's expressions copied into the condition, where common
    subexpressions are not shared, so the record rule would run again (four times slower on
    ratings lines). The partition id added here is a cheap nondeterministic column: the
    optimizer does not push filters through a projection holding one, so the rule runs once,
    in the projection, where repeated parts (the split, the trims) are computed once.
    """
    return df.select("*", record.alias(name), F.spark_partition_id().alias("_part"))


def rows_where(parsed: DataFrame, condition) -> DataFrame:
    """Filter a frame made by ``evaluated_once`` without re-evaluating its record rule."""
    return parsed.where(condition & (F.col("_part") >= 0)).drop("_part")


def _rating_lines(lines: DataFrame, drop_cr: bool = True) -> DataFrame:
    text = R.strip_record(F.coalesce(F.col("line"), F.lit("")), drop_cr)
    return evaluated_once(lines, "_r", R.rating_record(text))


def _movie_lines(lines: DataFrame, drop_cr: bool = True) -> DataFrame:
    text = R.strip_record(F.coalesce(F.col("line"), F.lit("")), drop_cr)
    return evaluated_once(lines, "_m", R.movie_record(text))


RATING_FIELDS = ("userId", "movieId", "rating", "timestamp")
MOVIE_FIELDS = ("movieId", "title", "genres")


def _fail_on_invalid(parsed: DataFrame, field: str) -> DataFrame:
    """Stop the job at the first invalid record, naming it (headers are not invalid)."""
    reason = F.col(f"{field}.reason")
    bad = reason.isNotNull() & (reason != F.lit("header"))
    check = F.when(bad, F.raise_error(F.concat(F.lit("Invalid record: "), F.col("line"))))
    return parsed.where(check.isNull() & (F.col("_part") >= 0))


def _valid(parsed: DataFrame, field: str, on_error: str) -> DataFrame:
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    if on_error == "fail":
        parsed = _fail_on_invalid(parsed, field)
    return rows_where(parsed, F.col(f"{field}.reason").isNull())


def read_ratings_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid ratings lines with their place: ``source, line_no`` and the four typed fields.

    ``on_error="drop"`` leaves invalid lines out (see ``invalid_rating_lines``);
    ``"fail"`` stops the job at the first one with ``Invalid record: <line>``.
    """
    parsed = _valid(_rating_lines(lines), "_r", on_error)
    return parsed.select("source", "line_no", *[F.col(f"_r.{f}").alias(f) for f in RATING_FIELDS])


def parse_rating_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Raw ratings CSV lines to typed ratings; headers are skipped, invalid lines dropped or fatal."""
    return _valid(_rating_lines(lines), "_r", on_error).select(*[F.col(f"_r.{f}").alias(f) for f in RATING_FIELDS])


def invalid_rating_lines(lines: DataFrame) -> DataFrame:
    """Every non-header ratings line that fails the rule: ``source, line_no, line, reason``."""
    parsed = _rating_lines(lines)
    bad = rows_where(parsed, F.col("_r.reason").isNotNull() & (F.col("_r.reason") != "header"))
    return bad.select("source", "line_no", "line", F.col("_r.reason").alias("reason"))


def read_movies_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid movies lines with their place: ``source, line_no, movieId, title, genres``."""
    parsed = _valid(_movie_lines(lines), "_m", on_error)
    return parsed.select("source", "line_no", *[F.col(f"_m.{f}").alias(f) for f in MOVIE_FIELDS])


def parse_movie_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Raw movies CSV lines to typed movies, titles unquoted; headers skipped, invalid lines dropped or fatal."""
    return read_movies_lines(lines, on_error).select(*MOVIE_FIELDS)


def invalid_movie_lines(lines: DataFrame) -> DataFrame:
    """Every non-header movies line that fails the rule: ``source, line_no, line, reason``."""
    parsed = _movie_lines(lines)
    bad = rows_where(parsed, F.col("_m.reason").isNotNull() & (F.col("_m.reason") != "header"))
    return bad.select("source", "line_no", "line", F.col("_m.reason").alias("reason"))


def quarantine_summary(ratings_lines: DataFrame, movies_lines: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, next to each file's data-line count.

    ``kind`` is ``ratings`` or ``movies``; ``lines`` counts the file's non-header lines and
    ``rejected`` those failing the rule for ``reason``. Files without rejects do not appear.
    """
    def summary(parsed: DataFrame, field: str, kind: str) -> DataFrame:
        reason = F.col(f"{field}.reason")
        counts = parsed.groupBy("source", reason.alias("reason")).agg(F.count(F.lit(1)).alias("rejected")).where(
            F.col("reason").isNull() | (F.col("reason") != "header"))
        # A window holds one row per reason.
        lines = F.sum("rejected").over(Window.partitionBy("source")).alias("lines")
        return counts.select(F.lit(kind).alias("kind"), "source", "reason", "rejected", lines).where(
            F.col("reason").isNotNull() & F.col("source").isNotNull())

    return summary(_rating_lines(ratings_lines), "_r", "ratings").unionByName(
        summary(_movie_lines(movies_lines), "_m", "movies"))


def drop_header_lines(lines: DataFrame, header: str = schemas.RATINGS_HEADER) -> DataFrame:
    """Lines other than the exact header (one trailing CR ignored); all else kept unchanged."""
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    return lines.where(text != F.lit(header)).select("source", "line_no", "line")


# Messages --------------------------------------------------------------------------------

def _topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message payloads as UTF-8 text (``line``), a null payload as empty text."""
    return messages.withColumn("line", R.text_of(F.col("value")))


def decode_rating_messages(messages: DataFrame) -> DataFrame:
    """Valid ratings-topic messages as typed ratings with ``partition, offset``."""
    text = R.strip_record(R.text_of(F.col("value")), drop_cr=False)
    parsed = evaluated_once(_topic(messages, schemas.RATINGS_TOPIC), "_r", R.rating_record(text))
    return rows_where(parsed, F.col("_r.reason").isNull()).select(
        "partition", "offset", *[F.col(f"_r.{f}").alias(f) for f in RATING_FIELDS])


def decode_movie_messages(messages: DataFrame) -> DataFrame:
    """Valid movies-topic messages as typed movies with ``partition, offset``."""
    text = R.strip_record(R.text_of(F.col("value")), drop_cr=False)
    parsed = evaluated_once(_topic(messages, schemas.MOVIES_TOPIC), "_m", R.movie_record(text))
    return rows_where(parsed, F.col("_m.reason").isNull()).select(
        "partition", "offset", *[F.col(f"_m.{f}").alias(f) for f in MOVIE_FIELDS])


def message_reason(topic: F.Column, value: F.Column) -> F.Column:
    """The record-rule outcome of a message of either topic (null when valid)."""
    text = R.strip_record(R.text_of(value), drop_cr=False)
    return (F.when(topic == F.lit(schemas.RATINGS_TOPIC), R.rating_record(text)["reason"])
            .when(topic == F.lit(schemas.MOVIES_TOPIC), R.movie_record(text)["reason"]))


def invalid_topic_records(messages: DataFrame) -> DataFrame:
    """Every message of either topic that is neither valid nor a header, with the reason."""
    tagged = evaluated_once(messages.select("topic", "partition", "offset", R.text_of(F.col("value")).alias("line"),
                                            "value"), "reason", message_reason(F.col("topic"), F.col("value")))
    bad = rows_where(tagged, F.col("reason").isNotNull() & (F.col("reason") != "header"))
    return bad.select("topic", "partition", "offset", "line", "reason")


def parse_score_requests(messages: DataFrame) -> DataFrame:
    """Scoring requests from ratings messages: ``partition, offset, userId, movieId, timeStamp``."""
    req = evaluated_once(_topic(messages, schemas.RATINGS_TOPIC), "_q", R.request_record(R.text_of(F.col("value"))))
    return rows_where(req, F.col("_q").isNotNull()).select(
        "partition", "offset", "_q.userId", "_q.movieId", "_q.timeStamp")


def drop_empty_messages(messages: DataFrame) -> DataFrame:
    """Ratings messages with a payload of at least one byte; whitespace counts as content."""
    kept = _topic(messages, schemas.RATINGS_TOPIC).where(
        F.col("value").isNotNull() & (F.octet_length("value") > 0))
    return kept.select("partition", "offset", F.col("value").cast("string").alias("line"))


def extract_user_ids(messages: DataFrame) -> DataFrame:
    """User id (text before the first comma) of each non-empty ratings message, labelled."""
    kept = drop_empty_messages(messages).withColumn("userId", R.leading_user_id(F.col("line")))
    return kept.where(F.col("userId").isNotNull()).select(
        "partition", "offset", "userId",
        F.concat(F.lit("userId: "), F.col("userId").cast("string")).alias("label"))


def hourly_message_counts(messages: DataFrame) -> DataFrame:
    """Messages and valid messages per topic and hour of broker time (UTC), late ones included."""
    valid = message_reason(F.col("topic"), F.col("value")).isNull()
    # Truncate on epoch seconds so the hour is a UTC hour whatever the session time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("timestamp")) / 3600) * 3600)
    return (messages.groupBy("topic", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(valid).alias("valid")))


# Encoders and store shapes -------------------------------------------------------------------

def encode_ratings(stored: DataFrame) -> DataFrame:
    """Each stored rating as a message value ``userId,movieId,rating,timestamp`` (``id, key, value``)."""
    value = R.encode_rating(F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("timestamp"))
    return stored.select("id", F.lit(None).cast("binary").alias("key"), value.alias("value"))


def encode_movies(movies: DataFrame) -> DataFrame:
    """Each movie as a message value ``movieId,title,genres,`` (``movieId, key, value``)."""
    value = R.encode_movie(F.col("movieId"), F.col("title"), F.col("genres"))
    return movies.select("movieId", F.lit(None).cast("binary").alias("key"), value.alias("value"))


def ratings_from_store(stored: DataFrame) -> DataFrame:
    """Stored ratings in the canonical shape; values are passed through unchecked."""
    return stored.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"),
                         "rating", "timestamp")


def movies_from_store(stored: DataFrame) -> DataFrame:
    """Stored movies in the canonical shape, every stored copy kept."""
    return stored.select(F.col("movie_id").alias("movieId"), "title", "genres")


def ratings_to_store(ratings: DataFrame) -> DataFrame:
    """Canonical ratings with a fresh random UUID record id, in stored names and order."""
    return ratings.select(F.uuid().alias("id"), F.col("userId").alias("user_id"),
                          F.col("movieId").alias("movie_id"), "rating", "timestamp")


def movies_to_store(movies: DataFrame) -> DataFrame:
    """Canonical movies with a fresh random UUID record id, in stored names and order."""
    return movies.select(F.uuid().alias("id"), F.col("movieId").alias("movie_id"),
                         "title", "genres")


def cast_ratings(df: DataFrame) -> DataFrame:
    """Ratings held as text (a CSV read without a schema) typed by column name.

    Values that do not convert become null instead of failing the job; other columns come first.
    """
    others = [c for c in df.columns if c not in RATING_FIELDS]
    return df.select(*others, R.to_int(F.col("userId")).alias("userId"), R.to_int(F.col("movieId")).alias("movieId"),
                     R.to_double(F.col("rating")).alias("rating"), R.to_long(F.col("timestamp")).alias("timestamp"))


def ratings_as_text(lines: DataFrame) -> DataFrame:
    """Ratings CSV lines cut into text columns, as a reader without a schema loads them.

    Empty lines and headers are no data. Missing fields are null, further ones ignored.
    """
    text = F.regexp_replace("line", "\r\\z", "")
    fields = F.split(text, ",", -1)
    return lines.where((text != "") & (text != F.lit(schemas.RATINGS_HEADER))).select(
        "source", "line_no", *[F.get(fields, F.lit(i)).alias(name) for i, name in enumerate(RATING_FIELDS)])


def training_triples(ratings: DataFrame) -> DataFrame:
    """The matrix cells to factorise: ``userId, movieId, rating`` with a finite rating."""
    finite = ~F.isnan("rating") & (F.abs(F.col("rating")) != F.lit(float("inf")))
    return ratings.where(finite).select("userId", "movieId", "rating")


def one_of_each_record(stored: DataFrame) -> DataFrame:
    """Stored ratings without the copies that repeated loads left under other record ids.

    Rows with the same user, movie, rating (NaN equals NaN) and time are one record; it keeps the
    smallest of their ids. Copies go before the shuffle where one task has read them.
    """
    fields = [c for c in schemas.STORED_RATINGS.fieldNames() if c != "id"]
    return stored.groupBy(*fields).agg(F.min("id").alias("id")).select("id", *fields)


# The user that each row is about, as an expression over its table. A ratings line counts whether or not the
# rest of it is valid.
USER_OF_ROW = {
    "stored_ratings": "user_id",
    "rec_requests": "user_id",
    "user_factors": "id",
    "saved_user_factors": "id",
    "rating_lines": r"try_cast(regexp_extract(line, r'^\s*([+-]?[0-9]+)\s*([,;]|$)', 1) AS bigint)",
}


def belongs_to(table: str, users: Sequence[int]) -> Column:
    """Whether a row of ``table`` is about one of ``users``; false where its user is null."""
    return F.coalesce(F.expr(USER_OF_ROW[table]).isin(list(users)), F.lit(False))
