"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import random
import re

import pytest

from marquee import session
from marquee.llm import search

from .conftest import DOCUMENTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs: list, queries: list, k: int) -> list:
    found = [(key, terms(text)) for key, text in docs]
    n_docs, n_terms = sum(1 for _, t in found if t), sum(len(t) for _, t in found)
    rows = []
    for item, text in queries:
        scored = []
        wanted = {t: sum(t in d for _, d in found) for t in set(terms(text))}
        for key, words in found:
            slack = 10 + 90 * len(words) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                        * (1_000_000_000 * words.count(t) // (1000 * words.count(t) + 8 * slack))
                        for t, df in wanted.items() if t in words)
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        rows += [(item, rank, key, -minus) for rank, (minus, _, _, key) in enumerate(sorted(scored)[:k], 1)]
    return rows


def found(spark, docs, queries, k: int) -> list:
    work = session.work_dir(spark, "search")
    search.write_index(docs, f"{work}/index")
    result = search.search(spark, f"{work}/index", queries, f"{work}/lists", k)
    assert result.columns == ["item", "rank", "key", "score"]
    return [tuple(r) for r in result.collect()]


@pytest.mark.parametrize("query_bytes", [search.QUERY_BYTES, 400])
def test_equals_scoring_every_document(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    common = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(chance.choices(words, common, k=chance.choice([0, 3, 20, 90])))) for i in range(3000)]
    docs += [(5000 + i, docs[7][1]) for i in range(40)]  # equal scores
    queries = [(i, " ".join(chance.choices(words, k=chance.randint(1, 30)))) for i in range(40)]
    queries += [(100, docs[7][1]), (101, "w3"), (102, "unheard"), (103, None), (104, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = found(spark, frame, spark.createDataFrame(queries, "item_id long, text string"), 10)
    assert sorted(got) == sorted(brute_force(docs, queries, 10))


def test_odd_rows(spark, odd):
    queries = [(1, "alpha BETA no key"), (None, "ünïcode Ünïcode 𝒳"), (2, "word1 x and1 and2 ÄÖ")]
    got = found(spark, odd, spark.createDataFrame(queries, "item_id long, text string"), 20)
    want = brute_force([d[:2] for d in DOCUMENTS], queries, 20)
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_no_rows(spark, empty):
    queries = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert found(spark, empty, queries, 3) == []
    assert found(spark, empty.limit(0), queries.where("false"), 3) == []
