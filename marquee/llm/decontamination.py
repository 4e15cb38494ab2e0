"""Finding benchmark passages in training documents.

A window is a run of benchmark words as long as the rule asks for. It occurs in a document only if
its rarest word does, so documents are searched for these words alone. Where one is found, the
position it has in its windows tells where each would start; windows that would stick out of the
document are dropped, and the rest are compared word by word. With a benchmark of usual size this happens
where the document is read, so that only the windows that do occur are shuffled, and no text for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import packed, unpacked
from marquee.llm.words import NOT_ALPHANUMERIC, ascii_lower, bounded_range, words

WINDOW = 13
# Words in all items together up to which tables made of them are broadcast: some 40 MB at most. Of more
# items, the different words are still broadcast, up to a number that takes some 60 MB.
BROADCAST_WORDS, BROADCAST_VOCABULARY = 200_000, 1_000_000


def benchmark_anchors(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """The rarest word of every window of the items.

    ``items`` has the columns ``item`` and ``words``, ``frequencies`` ``word`` and ``count``. Windows
    that share their rarest word in one place share a row: ``at`` is its place in the item,
    ``first`` and ``last`` are the places where these windows start, ``length`` is their length and
    ``near`` the item's words from ``first`` on, as far as the windows reach.
    """
    items = items.where(F.size("words") > 0).distinct()
    length = F.least(F.size("words"), F.lit(window))
    places = items.select("item", "words", F.posexplode("words").alias("at", "word"))
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")
    ranked = (places.join(frequencies, "word", "left")
              .groupBy("item", "words")
              .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", rarity.alias("rarity")))),
                               lambda x: x["rarity"]).alias("rarities")))
    rarest = F.transform(F.sequence(F.lit(0), F.size("words") - length),
                         lambda s: F.struct(s.alias("start"), F.array_min(
                             F.slice("rarities", s + 1, length)).alias("rarest")))
    found = (ranked.select("item", "words", length.alias("length"), F.inline(rarest))
             .groupBy("item", "words", "length", F.col("rarest.word").alias("word"),
                      F.col("rarest.at").alias("at"))
             .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    return found.select("item", "word", "at", "first", "last", "length", F.slice(
        "words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("length"))
        .alias("near"))


def summed_up() -> list[Column]:
    """``n_hit`` and ``items`` of the column ``windows``; null if it is.

    Each window has its ``item``, the place of its ``start`` in the document, and its ``length``.
    """
    hit = F.array_distinct(F.flatten(F.transform("windows", lambda w: F.sequence(
        w["start"], w["start"] + w["length"] - 1))))
    named = F.array_sort(F.array_compact(F.array_distinct(
        F.transform("windows", lambda w: w["item"]))))
    found = F.col("windows").isNotNull()
    return [F.when(found, F.size(hit)).cast("long").alias("n_hit"), F.when(found, named).alias("items")]


def compared_in_place(rows: DataFrame, said: Column, anchors: DataFrame) -> DataFrame:
    """``rows`` with ``n_words``, ``n_hit`` and ``items``, the last two null if no window occurs.

    ``said`` are a row's words. Windows are compared beside the words they are searched in, and summed up
    by ``doc`` before they meet the rows, whose texts are then only shuffled if the caller reads them.
    """
    # The words are taken by their places: a filter for texts without words would cut each text again.
    places = (rows.select("doc", said.alias("said"))
              .select("doc", "said", F.explode(bounded_range(F.lit(0), F.size("said") - 1)).alias("place"))
              .withColumn("word", F.get("said", "place")))
    start = F.col("place") - F.col("at") + F.col("nth")
    windows = (places.join(anchors, "word")
               .select("*", F.explode(F.sequence("first", "last")).alias("nth"))
               .where((start >= 0) & (F.slice("said", F.greatest(start, F.lit(0)) + 1, F.col("length"))
                                      == F.slice("near", F.col("nth") - F.col("first") + 1, F.col("length"))))
               .groupBy(F.col("doc").alias("of"))
               .agg(F.collect_set(F.struct("item", start.alias("start"), "length")).alias("windows"))
               .select("of", *summed_up()))
    return (rows.withColumn("n_words", F.size(said).cast("long"))
            .join(windows, F.col("doc") == F.col("of"), "left"))


def compared_by_document(rows: DataFrame, said: Column, anchors: DataFrame, asked: DataFrame) -> DataFrame:
    """The same for anchors that are too many to broadcast: what may occur is brought to the texts.

    ``asked`` has the different words of the anchors.
    """
    start = F.col("place") - F.col("at")
    places = rows.select("doc", F.posexplode(said).alias("place", "word")).join(asked, "word")
    candidates = places.join(anchors, "word").where(start + F.col("last") >= 0)
    by_doc = (candidates.groupBy(F.col("doc").alias("of"))
              .agg(F.collect_set(F.struct("item", start.alias("start"), "first", "last", "length",
                                          "near")).alias("candidates")))

    def occurring(c):
        starts = F.filter(F.sequence(c["first"], c["last"]), lambda s: (
            (c["start"] + s >= 0) & (c["start"] + s + c["length"] <= F.size("said"))
            & (F.slice("said", F.greatest(c["start"] + s, F.lit(0)) + 1, c["length"])
               == F.slice(c["near"], s - c["first"] + 1, c["length"]))))
        return F.transform(starts, lambda s: F.struct(
            c["item"].alias("item"), (c["start"] + s).alias("start"), c["length"].alias("length")))

    return (rows.join(by_doc, F.col("doc") == F.col("of"), "left")
            .withColumn("said", said)
            .withColumn("n_words", F.size("said").cast("long"))
            .withColumn("windows", F.when(F.col("candidates").isNotNull(),
                                          F.flatten(F.transform("candidates", occurring))))
            .select("row", "n_words", *summed_up()))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      key: str = "doc_id", item: str = "item_id", item_text: str = "text",
                      window: int = WINDOW, share: int = 20) -> DataFrame:
    """All rows of ``docs`` with the benchmark items found in them.

    A to Z count as a to z; words are runs of digits, letters and characters outside ASCII. A
    document word is hit if it lies in an occurrence of ``window`` consecutive words of an item; an
    item with fewer words is one window, and one without words has none. Null texts have no
    words.

    Added columns, which replace input columns of the same names: ``n_words``, ``n_hit`` (words
    hit), ``items`` (the ids found, as sorted strings; an item with a null id hits words but is not
    listed) and ``contaminated`` (a word is hit, and so is at least one word in ``share``). Rows equal in
    ``key`` and text count as one document and come out alike.

    The words of all items are counted first. Unless they are very many different ones, only document
    words that may begin a comparison are shuffled, and none at all if the items are few.
    """
    rows = packed(docs, doc=F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("h")))
    said = words(ascii_lower(F.col("row")[text]), NOT_ALPHANUMERIC)
    items = benchmark.select(F.col(item).cast("string").alias("item"),
                             words(ascii_lower(F.col(item_text)), NOT_ALPHANUMERIC).alias("words"))

    asked = items.select(F.explode("words").alias("word"))
    size, vocabulary = asked.agg(F.count("*"), F.count_distinct("word")).first()
    shared = F.broadcast if vocabulary <= BROADCAST_VOCABULARY else (lambda table: table)

    frequencies = (rows.select(F.explode(said).alias("word")).join(shared(asked.distinct()), "word")
                   .groupBy("word").count())
    anchors = benchmark_anchors(items, frequencies, window)

    if size <= BROADCAST_WORDS:
        matched = compared_in_place(rows, said, F.broadcast(anchors))
    else:
        anchors = anchors.checkpoint()
        matched = compared_by_document(rows, said, anchors, shared(anchors.select("word").distinct()))

    n_hit = F.coalesce("n_hit", F.lit(0))
    return unpacked(matched, docs.columns, n_words=F.col("n_words"), n_hit=n_hit,
                    items=F.coalesce("items", F.array().cast("array<string>")),
                    contaminated=(n_hit > 0) & (share * n_hit >= F.col("n_words")))
