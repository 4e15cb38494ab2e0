"""Document quality by weak supervision.

Simple rules vote that a text is poor or good, or abstain. Expectation-maximisation estimates
how often each rule is right about poor and about good texts from how the rules agree on the
whole corpus, without labels. A text is kept by its posterior probability of being good rather than
by passing every rule.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.columns import packed, unpacked

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_different", "n_most_common", "n_capital_words", "n_exclaimed", "n_bare_words")
POOR, ABSTAIN, GOOD = 0, 1, 2

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a whole text; null counts as empty.

    Words are runs without ASCII white space. A word is repeated if it lies in a window of three
    words that occurs twice or more, the first occurrence included. A duplicate line has a word and
    equals an earlier line. Bare words hold no ASCII letter or digit and no other script's
    characters.
    """
    text = text or ""
    words = text.encode().split()
    n = len(words)
    seen: set[str] = set()
    duplicates = 0
    for line in text.split("\n"):
        if line in seen:
            duplicates += bool(line.strip(SPACES))
        seen.add(line)
    counts = Counter(words)
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            duplicates, _repeated_words(words), len(counts), max(counts.values(), default=0),
            sum(c for w, c in counts.items() if len(w) > 1 and w.isupper()),
            sum(c for w, c in counts.items() if w.endswith(b"!")),
            sum(c for w, c in counts.items() if len(w) == 1 and not w.isalnum()))


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = np.zeros(len(words), dtype=bool)
    starts = np.flatnonzero([counts[w] > 1 for w in windows])
    for shift in range(3):
        inside[starts + shift] = True
    return int(inside.sum())


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([measure(t) for t in batch], columns=list(MEASURES), dtype="int64")


def base_failed(m: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return ((m["n_words"] < MIN_WORDS)
            | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"]))


def _vote(poor: Column, good: Column | None = None) -> Column:
    vote = F.when(poor, POOR)
    return (vote if good is None else vote.when(good, GOOD)).otherwise(ABSTAIN)


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a text with measures ``m``."""
    share = {name: m[name] / F.greatest(m["n_words"], F.lit(1)) for name in MEASURES}
    length = share["word_chars"]
    return {
        "symbols": _vote(share["n_symbols"] > 0.2, share["n_symbols"] < 0.02),
        "symbol_runs": _vote((share["n_symbols"] > 1) | (share["n_bare_words"] > 0.2)),
        "capitals": _vote(share["n_capital_words"] > 0.4, share["n_capital_words"] < 0.1),
        "exclamations": _vote(share["n_exclaimed"] > 0.2, share["n_exclaimed"] < 0.05),
        "repetition": _vote(share["n_repeat_words"] > 0.35, share["n_repeat_words"] < 0.15),
        "one_word": _vote(share["n_most_common"] > 0.25, share["n_most_common"] < 0.15),
        "few_words": _vote(m["n_different"] < 2 * F.sqrt(m["n_words"])),
        "word_length": _vote((length < 2) | (length > 15), length.between(3, 10)),
    }


def fit_rules(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100,
              prior_good: float = 0.9, strength: float = 0.1):
    """Estimate how the rules vote on poor and on good texts; returns a posterior function.

    ``patterns`` has a row of votes per pattern that occurs, ``counts`` how many texts have it.
    Estimation starts from the belief that a rule votes poor on three in ten poor texts, as most have
    faults of one kind, and on one in a hundred good ones. The belief keeps the weight of a share
    ``strength`` of all texts, however many there are. The function returned gives the
    probability that texts with given votes are good.
    """
    total = max(1.0, float(counts.sum()))
    belief = np.array([[0.3, 0.2, 0.5], [0.01, 0.2, 0.79]])[:, None, :]
    belief = np.repeat(belief, patterns.shape[1], axis=1)
    table, good = belief.copy(), prior_good

    def posterior(votes: np.ndarray) -> np.ndarray:
        rules = np.arange(votes.shape[1])
        logs = np.log(table)[:, rules, votes].sum(axis=2) + np.log([[1 - good], [good]])
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))

    for _ in range(rounds):
        likely = posterior(patterns)
        for side, weight in enumerate((1 - likely, likely)):
            weight = weight * counts
            found = np.stack([((patterns == v) * weight[:, None]).sum(axis=0)
                              for v in (POOR, ABSTAIN, GOOD)], axis=1)
            table[side] = ((found + strength * total * belief[side])
                           / (weight.sum() + strength * total))
        good = float(((likely * counts).sum() + strength * total * prior_good)
                     / (total * (1 + strength)))
    return posterior


def assess(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """All rows of ``docs`` with their measures, ``base_failed``, ``p_good`` and ``kept``.

    A text is kept unless it fails the base rule or its probability of being good is under
    ``threshold``. The rules are fitted on the votes on all texts; the driver gets one count per
    combination of votes, of which there are at most 3 to the number of rules. Null and empty
    texts fail the base rule. The added columns replace input columns of the same names.
    """
    rows = packed(docs, m=measures(F.col(text)))
    pattern = F.concat(*[v.cast("string") for v in votes(F.col("m")).values()])
    judged = rows.select("row", "m", pattern.alias("votes"))
    counted = judged.groupBy("votes", base_failed(F.col("m")).alias("failed")).count()
    seen = [r for r in counted.collect() if not r["failed"]]
    chance = {}
    if seen:
        patterns = np.array([[int(v) for v in r["votes"]] for r in seen])
        posterior = fit_rules(patterns, np.array([r["count"] for r in seen], dtype=float))
        chance = {r["votes"]: float(p) for r, p in zip(seen, posterior(patterns))}
    known = docs.sparkSession.createDataFrame(
        list(chance.items()), "pattern string, p_good double") if chance else None
    if known is None:
        scored = judged.withColumn("p_good", F.lit(None).cast("double"))
    else:
        # At most 3 ** len(names) short rows.
        scored = judged.join(F.broadcast(known), F.col("votes") == F.col("pattern"), "left")
    failed = base_failed(F.col("m"))
    return unpacked(scored, docs.columns, **{name: F.col("m")[name] for name in MEASURES},
                    base_failed=failed, p_good=F.when(~failed, F.col("p_good")),
                    kept=~failed & F.coalesce(F.col("p_good") >= threshold, F.lit(True)))
