"""Removing passages of lines that already occurred earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import packed, unpacked
from marquee.llm.words import bounded_range

WINDOW = 3
SPACE = r"\x20\x09-\x0D"
# Fewer lines than a window are a passage too if they hold more words than this.
PASSAGE_WORDS = 50


def remove_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Keep the first occurrence of every repeated passage, remove later ones.

    Each three consecutive lines that hold a word form a window; so do one or two such lines that
    hold more than 50 words together. Where a window occurs again, in another document or further
    down in the same one, the lines it covers are removed; windows that overlap are merged. The
    occurrence with the smallest ``key``, then the smallest text hash, then the highest place in
    the text is the first. Every different line of the corpus stays at least once.

    Blank lines are skipped when windows are formed and stay. Shorter lines that are repeated
    alone or in twos stay. A document of which all lines were repeats keeps its row, with no text left but blank lines. Null texts stay null. Rows
    equal in ``key`` and text count as one document and come out alike.

    Returns all rows with their columns, ``text`` without the removed lines, and
    ``n_removed_lines``, which replaces an input column of that name.
    """
    said = F.col("row")[text]
    lines = F.split(said, "\n")
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    filled = F.filter(numbered, lambda x: x["line"].rlike(f"[^{SPACE}]"))
    rows = packed(docs, doc=F.struct(F.col(key).alias("key"),
                                     F.xxhash64(F.col(text)).alias("hash")))

    hashes = rows.select("doc", F.transform(filled, lambda x: F.struct(
        F.xxhash64(x["line"]).alias("hash"),
        F.regexp_count(x["line"], F.lit(f"[^{SPACE}]++")).alias("words"))).alias("h"))

    def windows_of(length: int) -> Column:
        def window(i: Column) -> Column:
            said = [F.element_at("h", i + k) for k in range(length)]
            value = F.xxhash64(*[line["hash"] for line in said])
            if length < WINDOW:
                value = F.when(sum(line["words"] for line in said) > PASSAGE_WORDS, value)
            return F.struct((i - 1).alias("start"), F.lit(length).alias("length"), value.alias("window"))

        every = F.transform(bounded_range(F.lit(1), F.size("h") - (length - 1)), window)
        return every if length == WINDOW else F.filter(every, lambda w: w["window"].isNotNull())

    windows = (hashes.select("doc", F.inline(F.concat(*[windows_of(n + 1) for n in range(WINDOW)])))
               .select("doc", F.struct("start", "length").alias("place"), "window"))
    place = F.struct("doc", "place")
    first = (windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    later = windows.join(first, "window").where(place > F.col("first"))
    covered = (later.groupBy(F.col("doc").alias("of"))
               .agg(F.collect_set("place").alias("places")))

    repeated = F.flatten(F.transform("places", lambda p: F.transform(
        F.sequence(p["start"], p["start"] + p["length"] - 1), lambda k: F.element_at("filled", k + 1)["at"])))
    kept = F.array_except(bounded_range(F.lit(0), F.size("lines") - 1), F.col("repeated"))
    found = F.col("places").isNotNull()
    cut = (rows.join(covered, F.col("doc") == F.col("of"), "left")
           .withColumn("lines", F.when(found, lines))
           .withColumn("filled", F.when(found, filled))
           .withColumn("repeated", F.when(found, F.array_distinct(repeated)))
           .withColumn("kept", F.when(found, kept)))
    shorter = F.array_join(F.transform("kept", lambda i: F.element_at("lines", i + 1)), "\n")
    return unpacked(cut, docs.columns, **{
        text: F.when(found, shorter).otherwise(said),
        "n_removed_lines": F.when(found, F.size("repeated")).otherwise(0)})
