"""Spelling groups against a search through all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marquee.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts: Counter, min_length: int, min_count: int, ratio: int) -> set:
    known = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    found, forms = {}, {}
    for word, n in known.items():
        others = sorted((-known[o], o) for o in known if near(word, o))
        if others and -others[0][0] >= ratio * n:
            forms[word] = others[0][1]
        found[word] = (n, len(others))
    rows = set()
    for word, (n, n_near) in found.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, n_near, known.get(form)))
    return rows


@pytest.fixture(scope="module")
def counts() -> Counter:
    """Made-up words of few letters, so that many are near, some along chains of forms."""
    chance = random.Random(3)
    found = Counter({"aaaaaaa": 2, "aaaaaab": 25, "aaaaabb": 260, "aaaabbb": 2600, "éÿéÿéÿé": 30, "éÿéÿéÿ": 3,
                     "x" * 3000: 2, "x" * 2999: 40, "short": 9, "singleton": 1})
    for _ in range(900):
        found["".join(chance.choices("abéö", k=chance.randint(5, 8)))] += chance.choice([1, 2, 3, 40])
    return found


@pytest.mark.parametrize("per_round", [spelling.BLOCKS_PER_ROUND, 50])
def test_equals_a_search_through_all_pairs(spark, counts, per_round, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCKS_PER_ROUND", per_round)
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    words = spark.createDataFrame([*rows, (None,), (None,), ("",)], "word string")
    found = spelling.group_variants(words, min_length=6)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == brute_force(counts, 6, 2, 10)


def test_words_are_runs_of_latin_letters(spark, odd):
    found = [r["word"] for r in spelling.words_of(odd.where("doc_id IN (3, 4, 7)"), "doc_id").collect()]
    assert found == ["Ünïcode", "ÄÖ", "words", "here"]


def test_no_words(spark, empty):
    assert spelling.group_variants(spelling.words_of(empty)).collect() == []
