"""Small made-up documents with the odd rows that every operator has to take."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(30_000))
DOCUMENTS = [
    (1, "Alpha beta gamma.\nDelta epsilon.\nZeta eta theta iota.\nKappa.", "a"),
    (1, "Alpha beta gamma.\nDelta epsilon.\nZeta eta theta iota.\nKappa.", "a"),
    (2, "Intro.\nalpha\nAlpha beta gamma.\nDelta epsilon.\nZeta eta theta iota.\nEnd.", "b"),
    (3, "", "b"), (4, None, None), (None, "no key here", "c"), (None, None, "c"),
    (5, " \n\t\n ", "a"), (6, LONG, "a"), (7, "Ünïcode ÄÖ 𝒳 words here\x85", "b"),
    (8, "x", "a"), (8, "y", "a"),
]
# Working columns of the operators, and results, under names that a caller might use as well.
CLASHING = ["row", "doc", "h", "place", "at", "print", "n_words", "slot", "position", "kept", "lines"]


@pytest.fixture(scope="session")
def odd(spark):
    frame = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, source string")
    return frame.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING])


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
