"""Grouping the spelling variants of a corpus's words.

Two words are near if one edit (an inserted, deleted or replaced letter) turns one into the other. For
every word its possible edits are generated and probed against Bloom filters of the vocabulary. Only
edits that may be words are shuffled, to a join with the vocabulary that removes false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import quoted
from marquee.llm.words import ascii_lower

LETTERS = r"[A-Za-zÀ-ÿ]+"

# Bits of the filters for each word of the vocabulary, and how many blocks of 64 bits (64 MB) are sent to
# the workers at a time. A larger vocabulary is probed in several rounds.
BITS_PER_WORD, BLOCKS_PER_ROUND = 24, 1 << 23
# Letters that are edited at a time in one task.
LETTERS_AT_ONCE = 100_000

# A word's hash is the sum of its letters times powers of an odd base, so that the hash of an edited word
# follows from that of the word. Odd numbers have an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 2**64))
# The bits that a word sets in its block: five of 64, by the last bits of its hash.
PATTERNS = np.bitwise_or.reduce(
    np.uint64(1) << np.random.default_rng(5).permuted(np.tile(np.arange(64, dtype=np.uint64), (4096, 1)),
                                                      axis=1)[:, :5], axis=1)


def powers(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(length, BASE, np.uint64)])


def letters_of(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(-1, length).astype(np.uint64)


@dataclass(frozen=True)
class Filters:
    """Bloom filters of blocks of 64 bits, one filter for each length of words.

    ``shards`` has the first block and the number of blocks of each length. ``blocks`` holds those
    from number ``first`` on, or none when the filters are being made.
    """

    shards: dict[int, tuple[int, int]]
    first: int = 0
    blocks: np.ndarray | None = None

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits of words of one length, by their hashes."""
        start, size = self.shards[length]
        mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        block = ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) + start
        return block, PATTERNS[(mixed & np.uint64(4095)).astype(np.int64)]

    def may_have(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Whether the blocks at hand may hold words with these hashes."""
        if length not in self.shards:
            return np.zeros(hashes.shape, bool)
        block, bits = self.place(hashes, length)
        block -= self.first
        here = (block >= 0) & (block < len(self.blocks))
        return here & (self.blocks[np.where(here, block, 0)] & bits == bits)


def edits(words: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple]:
    """Edits of words of one length that may be words: (numbers of the words, the edited words).

    Deletions, and replacements by a later letter, are enough: the rest are the same pairs seen from
    the other word. Of equal letters in a row only the first is deleted, so no edit comes twice.
    """
    length = words.shape[1]
    scale = powers(length)
    terms = words * scale[:length]
    total = terms.sum(axis=1, dtype=np.uint64)
    before = np.zeros(len(words), np.uint64)
    for i in range(length):
        letter, term = words[:, i], terms[:, i]
        shorter = before + (total - before - term) * INVERSE
        new = np.ones(len(words), bool) if i == 0 else letter != words[:, i - 1]
        found = np.flatnonzero(new & filters.may_have(shorter, length - 1))
        if len(found):
            yield found, np.delete(words[found], i, axis=1)
        replaced = (total - term)[:, None] + alphabet * scale[i]
        found, by = np.nonzero((alphabet > letter[:, None]) & filters.may_have(replaced, length))
        if len(found):
            changed = words[found]
            changed[:, i] = alphabet[by]
            yield found, changed
        before += term


def words_of(docs: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """A row ``word`` for each run of Latin letters in the texts, beside the given columns of its text.

    A to Z are in lower case, other letters as they are. Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(quoted(text)), F.lit(LETTERS), F.lit(0))
    found = docs.select(*[F.col(quoted(c)) for c in columns], F.explode(runs).alias("word"))
    return found.withColumn("word", ascii_lower(F.col("word")))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and ``near_n``.

    ``vocabulary`` has distinct words ``word`` with their counts ``n``, and is read several times.
    """
    spark = vocabulary.sparkSession
    sizes = vocabulary.groupBy(F.char_length("word").alias("length")).count().orderBy("length").collect()
    shards, blocks = {}, 0
    for length, count in sizes:
        shards[length] = (blocks, size := math.ceil(count * BITS_PER_WORD / 64))
        blocks += size
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r[0]) for r in letters if r[0]), np.uint64)

    def by_length(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                step = max(1, LETTERS_AT_ONCE // length)
                for at in range(0, len(group), step):
                    part = group.iloc[at:at + step]
                    yield part, letters_of(part["word"].to_list(), length)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, words in by_length(batches):
            length = words.shape[1]
            hashes = (words * powers(length)[:length]).sum(axis=1, dtype=np.uint64)
            block, bits = Filters(shards).place(hashes, length)
            yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    def probing(shared):
        def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part, words in by_length(batches):
                for found, changed in edits(words, alphabet, shared.value):
                    edited = np.ascontiguousarray(changed.astype(np.uint32)).view(f"<U{changed.shape[1]}")
                    rows = part.iloc[found]
                    yield pd.DataFrame({"word": rows["word"].array, "n": rows["n"].array,
                                        "edited": edited.ravel().astype(object)})
        return probe

    filled = (vocabulary.select("word").mapInPandas(place, "block long, bits long")
              .groupBy("block").agg(F.bit_or("bits").alias("bits")))
    if blocks > BLOCKS_PER_ROUND:
        filled = filled.checkpoint()
    found = spark.createDataFrame([], "word string, n long, edited string")
    for first in range(0, blocks, BLOCKS_PER_ROUND):
        last = min(blocks, first + BLOCKS_PER_ROUND)
        rows = filled.where(F.col("block").between(first, last - 1)).toArrow()
        bits = np.zeros(last - first, np.uint64)
        bits[rows["block"].to_numpy() - first] = rows["bits"].to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(Filters(shards, first, bits))
        found = found.union(vocabulary.select("word", "n")
                            .mapInPandas(probing(shared), "word string, n long, edited string"))

    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = found.join(known, F.col("edited") == F.col("near"))
    both = F.explode(F.array(F.struct("word", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("word").alias("near"),
                                      F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def group_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2,
                   ratio: int = 10) -> DataFrame:
    """The usual form of each word that has at least ``min_length`` letters and ``min_count`` rows.

    ``words`` has a row for each occurrence of a word. Returns one row per distinct word: ``word``, its
    number of occurrences ``n``, the number ``n_near`` of words near to it, and ``form``, the most
    frequent of these (the first in code-point order among equals), with its count ``form_n``, if it
    occurs at least ``ratio`` times as often. ``root`` follows the forms to the last one; it is the
    word itself if that has no form. Nulls are no words, and other columns are ignored.
    """
    vocabulary = (words.select(F.col(quoted(word)).alias("word")).where(F.char_length("word") >= min_length)
                  .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint())
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form"))).alias("best"))
    form_n = -F.col("best.minus_n")
    usual = form_n >= ratio * F.col("n")
    rows = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, form_n).alias("form_n")).checkpoint()

    # Each form occurs ``ratio`` times as often as the one before, which bounds the steps to the last.
    most = rows.agg(F.max("n")).first()[0] or 1
    steps = math.log(max(1, most / min_count), ratio)
    forms = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
    return rows.join(forms, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
