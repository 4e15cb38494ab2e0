"""Counting the tokens of texts as a given tokenizer would produce them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.columns import packed, unpacked

CACHE_SIZE = 1_000_000

# Latin text, in which lower case, normal form and character classes are the same in any
# version of Unicode. Everything else is left to the tokenizer as a whole.
PLAIN = re.compile("[\t\n\r\x20-\x7e¡-įı-ɏ]*")


class TokenCounter:
    """Counts tokens by adding up the lengths of a text's words.

    Lengths come from two tables: a compact one of frequent words, made once and sent to all
    workers, and what each worker adds to it as it meets other words. The worker's additions are
    dropped when there are more than ``CACHE_SIZE``.
    """

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        self.frequent, self.known = frequent, dict(frequent)

    def __call__(self, text: str | None) -> int:
        text = text or ""
        lower = text.lower()
        # In lower case, a word could become a special token that the text does not hold.
        if not PLAIN.fullmatch(text) or any(s in text or s in lower for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        words = lower.split()
        if missing := set(words).difference(self.known):
            if len(self.known) > len(self.frequent) + CACHE_SIZE:
                self.known = dict(self.frequent)
                missing = set(words).difference(self.known)
            self.known.update(self.lengths(list(missing)))
        return sum(map(self.known.__getitem__, words))

    def lengths(self, words: list[str]) -> dict[str, int]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: len(e) for w, e in zip(words, found)}


def check_splits_words(tokenizer: str) -> None:
    """Raise an error unless the tokenizer lower-cases texts and drops the white space in them.

    Only then is a text as long as its words together.
    """
    steps = json.loads(tokenizer)
    normal = [s["type"] for s in (steps["normalizer"] or {}).get("normalizers", [])]
    first = (steps["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    if (normal != ["NFC", "Replace", "Lowercase"] or first.get("type") != "Split"
            or not first["invert"] or first["behavior"] != "Removed"):
        raise ValueError("this tokenizer does not lower-case texts and split them into words")


def frequent_lengths(tokenizer: str) -> dict[str, int]:
    """The lengths of the vocabulary's whole words, which a tokenizer has for being frequent.

    The vocabulary bounds the size of this table.
    """
    model = json.loads(tokenizer)["model"]
    end = model["end_of_word_suffix"]
    whole = [w[:-len(end)] for w in model["vocab"] if w.endswith(end) and w != end]
    return TokenCounter(tokenizer, {}).lengths([w for w in whole if w.isascii()])


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text",
                 limit: int = 2048) -> DataFrame:
    """All rows of ``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``n_tokens`` is what the library gives for the whole text without added special tokens; strings
    of special tokens inside a text count as these tokens. Null texts count as empty. The
    added columns replace input columns of the same names. The job has no shuffle.

    ``tokenizer_file`` is read by Spark's driver and sent to the workers with the table.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    check_splits_words(tokenizer)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, frequent_lengths(tokenizer)))

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        count = TokenCounter(*shared.value)
        for batch in texts:
            yield pd.Series([count(t) for t in batch], dtype="int64")

    rows = packed(docs, n_tokens=tokens(F.col(text)),
                  n_bytes=F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long"))
    return unpacked(rows, docs.columns, n_bytes=F.col("n_bytes"), n_tokens=F.col("n_tokens"),
                    over_limit=F.col("n_tokens") > limit)
