"""Validation and parsing rules for ratings and movies records, as column expressions.

A record arrives as one line of text: a line of a CSV file or the payload of a topic message.
The rules below turn that text into typed fields plus a ``reason`` column:

- ``None``: the record is valid;
- ``"header"``: the record is the file header and is skipped, never reported;
- ``"field_count"``: wrong number of fields;
- ``"bad_number"``: a field that must be numeric is not.

Numbers are checked with strict patterns before casting, because Spark's casts accept more
than the record format allows (``4.5d``, ``inf``, surrounding whitespace).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee import schemas

# A decimal integer: optional sign and digits; the range is checked by the cast.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal floating-point number with optional exponent, or NaN / Infinity.
DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"
# A quoted CSV field opening at the start of the text or after a comma; an unterminated quote
# runs to the end of the text, as CSV readers treat it.
QUOTED_FIELD_PATTERN = r'(^|,)"([^"]|"")*("|\z)'


def text_of(value: Column) -> Column:
    """Message bytes (or text) as UTF-8 text; a null payload counts as empty."""
    return F.coalesce(value.cast("string"), F.lit(""))


def strip_record(text: Column, drop_cr: bool) -> Column:
    """Drop one trailing CR (file lines only), then every trailing comma."""
    if drop_cr:
        text = F.regexp_replace(text, "\r\\z", "")
    return F.regexp_replace(text, ",+\\z", "")


def to_int(field: Column) -> Column:
    """Trimmed decimal text as a 32-bit int, null when it is not one."""
    s = F.trim(field)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def to_long(field: Column) -> Column:
    """Trimmed decimal text as a 64-bit long, null when it is not one."""
    s = F.trim(field)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("bigint"))


def to_double(field: Column) -> Column:
    """Trimmed decimal, exponent, NaN or Infinity text as a double, null otherwise."""
    s = F.trim(field)
    return F.when(s.rlike(DOUBLE_PATTERN), s.try_cast("double"))


def rating_record(text: Column) -> Column:
    """Parse stripped ratings text into ``struct<userId, movieId, rating, timestamp, reason>``.

    Exactly four comma-separated fields, spaces around fields ignored; ids must be 32-bit
    integers, the rating a double and the timestamp a 64-bit integer. Values are not range
    checked, so 9.5 and NaN are valid ratings.
    """
    fields = F.split(text, ",", -1)
    user, movie = to_int(F.get(fields, 0)), to_int(F.get(fields, 1))
    rating, ts = to_double(F.get(fields, 2)), to_long(F.get(fields, 3))
    reason = (
        F.when(text == F.lit(schemas.RATINGS_HEADER), F.lit("header"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(user.isNull() | movie.isNull() | rating.isNull() | ts.isNull(), F.lit("bad_number"))
    )
    return F.struct(
        user.alias("userId"), movie.alias("movieId"), rating.alias("rating"),
        ts.alias("timestamp"), reason.alias("reason"),
    )


def csv_field_count(text: Column) -> Column:
    """Number of fields of one RFC 4180 record: commas inside quoted fields do not count."""
    unquoted = F.regexp_replace(text, QUOTED_FIELD_PATTERN, "$1Q")
    return F.size(F.split(unquoted, ",", -1))


def movie_record(text: Column) -> Column:
    """Parse stripped movies text into ``struct<movieId, title, genres, reason>``.

    The text is read as one RFC 4180 record: a quoted field may hold commas and a doubled quote
    stands for one quote. Three or more fields are needed (extra ones are ignored) and the
    trimmed id must be a 32-bit integer. Title and genres are kept exactly; an empty title is
    an empty string.
    """
    parsed = F.from_csv(text, "a STRING, b STRING, c STRING", {"escape": '"'})
    movie = to_int(parsed["a"])
    reason = (
        F.when(text == F.lit(schemas.MOVIES_HEADER), F.lit("header"))
        .when(csv_field_count(text) < 3, F.lit("field_count"))
        .when(movie.isNull(), F.lit("bad_number"))
    )
    return F.struct(
        movie.alias("movieId"),
        F.coalesce(parsed["b"], F.lit("")).alias("title"),
        F.coalesce(parsed["c"], F.lit("")).alias("genres"),
        reason.alias("reason"),
    )


def request_record(text: Column) -> Column:
    """Scoring request from a ratings message: fields 0, 1 and 3, the rating left unexamined.

    Returns ``struct<userId, movieId, timeStamp>``, null unless the text has at least four
    comma-separated fields, integer ids and a 64-bit integer time.
    """
    fields = F.split(text, ",", -1)
    user, movie, ts = to_int(F.get(fields, 0)), to_int(F.get(fields, 1)), to_long(F.get(fields, 3))
    ok = (F.size(fields) >= 4) & user.isNotNull() & movie.isNotNull() & ts.isNotNull()
    return F.when(ok, F.struct(user.alias("userId"), movie.alias("movieId"), ts.alias("timeStamp")))


def leading_user_id(text: Column) -> Column:
    """The text before the first comma, trimmed, as a 32-bit user id (null if it is not one)."""
    return to_int(F.substring_index(text, ",", 1))


def csv_field(value: Column, quote_empty: bool = False) -> Column:
    """One field as RFC 4180 text: quoted, inner quotes doubled, only when it must be.

    ``quote_empty`` writes an empty value as ``""``; the last field of a record needs it when
    trailing commas are dropped on reading.
    """
    s = value.cast("string")
    if quote_empty:
        return F.when(s == F.lit(""), F.lit('""')).otherwise(csv_field(value))
    return F.when(
        s.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    ).otherwise(s)


def rating_text(rating: Column) -> Column:
    """A rating as the shortest decimal that reads back as the same double (4.0, NaN)."""
    return rating.cast("string")


def encode_rating(user: Column, movie: Column, rating: Column, ts: Column) -> Column:
    """``userId,movieId,rating,timestamp`` as UTF-8 bytes, no trailing comma."""
    text = F.concat_ws(",", user.cast("string"), movie.cast("string"), rating_text(rating),
                       ts.cast("string"))
    return F.encode(text, "UTF-8")


def encode_movie(movie: Column, title: Column, genres: Column) -> Column:
    """``movieId,title,genres,`` as UTF-8 bytes: RFC 4180 fields and one trailing comma.

    An empty genres field is written ``""``: bare, it would be lost with the trailing commas.
    """
    text = F.concat(csv_field(movie), F.lit(","), csv_field(title), F.lit(","),
                    csv_field(genres, quote_empty=True), F.lit(","))
    return F.encode(text, "UTF-8")
