"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in a few bits are found with a hierarchical index in Gray order.
Neighbours in Gray order differ in few bits, so a run of them shares many. A node of the index
keeps the bits that all fingerprints below it share, and a search adds up the differences to
these bits on its way down and drops a whole group as soon as there are too many. The top nodes
deal the fingerprints out to tasks; each task indexes its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import packed
from marquee.llm.components import star_components

GROUP_ROWS = 50_000
MAX_GROUPS = 65_536
FANOUT = 16
BLOCK = 512
SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed whole number.

    A to Z count as a to z and ASCII white space separates words. A text with fewer words than
    a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.unpackbits(hashes[at:at + 4096].view(np.uint8), bitorder="little")
        counts += part.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3):
    """A column expression with the fingerprint of each text."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return simhash(docs[text])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the Gray code sequence."""
    rank = prints.astype("u8", copy=True)
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def gray_rank_column(column):
    """``gray_rank`` as a column expression, as a double that grows with the rank."""
    rank = column
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    return F.shiftrightunsigned(rank, 1).cast("double")


class GrayIndex:
    """Nodes in Gray order, level by level; each keeps the bits shared by all below it.

    ``levels[0]`` are the given nodes. Of the bits a node shares, those its parent shares too are
    counted at the parent, so only the others are kept.
    """

    def __init__(self, shared: np.ndarray, pattern: np.ndarray):
        self.levels = [(shared, pattern)]
        while len(shared) > 1:
            first = np.arange(0, len(shared), FANOUT)
            ones = np.bitwise_and.reduceat(pattern & shared, first)
            zeros = np.bitwise_and.reduceat(~pattern & shared, first)
            self.levels[-1] = (shared & ~np.repeat(ones | zeros, FANOUT)[:len(shared)], pattern)
            shared, pattern = ones | zeros, ones
            self.levels.append((shared, pattern))

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node of level 0) that differ in at most ``distance`` shared bits."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=np.int64)
        apart = np.zeros(len(queries), dtype=np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            shared, pattern = self.levels[depth]
            if depth < len(self.levels) - 1:
                query, apart = np.repeat(query, FANOUT), np.repeat(apart, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                there = node < len(shared)
                query, node, apart = query[there], node[there], apart[there]
            apart = apart + np.bitwise_count((queries[query] ^ pattern[node]) & shared[node])
            near = apart <= distance
            query, node, apart = query[near], node[near], apart[near]
        return query, node


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a`` and ``b``; ``root`` maps each row to the smallest of its tree."""
    while len(a):
        a, b = root[a], root[b]
        differ = a != b
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
    return root


def _links_in_group(distance: int):
    """Links between a group's own fingerprints and all that were sent to it.

    Emits a spanning tree of each set that hangs together, so the rows never exceed the group's.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy().view("u8")
        own = np.flatnonzero(rows["own"].to_numpy())
        own = own[np.argsort(gray_rank(prints[own]))]
        root = np.arange(len(prints))
        if len(own):
            index = GrayIndex(np.full(len(own), ~np.uint64(0)), prints[own])
            for at in range(0, len(prints), BLOCK):
                query, node = index.search(prints[at:at + BLOCK], distance)
                root = merge(root, query + at, own[node])
        linked = root != np.arange(len(prints))
        return pd.DataFrame({"a": prints[linked].view("i8"), "b": prints[root[linked]].view("i8")})

    return link


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at ``distance`` or fewer bits.

    ``prints`` has one row per different fingerprint in its column ``print``. Groups are ranges of
    the Gray order with about as many rows each, at most ``MAX_GROUPS``. The driver holds two
    numbers per group. A fingerprint is sent to each earlier group that may hold a near one.
    """
    ranked = prints.select("print", gray_rank_column(F.col("print")).alias("rank"))
    groups = min(MAX_GROUPS, -(-ranked.count() // GROUP_ROWS))
    cuts = (sorted(set(ranked.approxQuantile("rank", [k / groups for k in range(1, groups)],
                                             0.1 / groups))) if groups > 1 else [])

    @F.pandas_udf("int")
    def group_of(rank: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, rank.to_numpy(), side="right").astype("int32"))

    grouped = ranked.select("print", group_of("rank").alias("group"))
    nodes = (grouped.groupBy("group").agg(F.bit_and("print").alias("ones"),
                                          F.bit_or("print").alias("any"))
             .orderBy("group").collect())
    numbers = np.array([n["group"] for n in nodes], dtype=np.int64)
    ones = np.array([n["ones"] for n in nodes], dtype="i8").view("u8")
    some = np.array([n["any"] for n in nodes], dtype="i8").view("u8")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = GrayIndex(ones | ~some, ones) if len(nodes) else None
        for batch in batches:
            batch = batch.reset_index(drop=True)
            yield batch.assign(own=True)
            values, home = batch["print"].to_numpy(), batch["group"].to_numpy()
            for at in range(0, len(values), BLOCK):
                query, node = index.search(values[at:at + BLOCK].view("u8"), distance)
                query, to = query + at, numbers[node]
                sent = to < home[query]
                yield pd.DataFrame({"print": values[query[sent]],
                                    "group": to[sent].astype("int32"), "own": False})

    dealt = grouped.mapInPandas(deal, "print long, group int, own boolean")
    return dealt.groupBy("group").applyInPandas(_links_in_group(distance), "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` or fewer bits.

    Returns a row per document: ``key``, ``text_hash`` (with the key it tells the row's text from
    others), ``fingerprint`` (16 hexadecimal digits), ``component_id`` (the smallest key among all
    documents reached over links, itself included) and ``component`` (a name of that group
    that exists even if its keys are null).

    Null and empty texts have fingerprint zero, linked like any other. Null keys are passed over
    when the smallest is taken; a group that has no other gets a null ``component_id``. Repeated rows
    come out repeated. Equal fingerprints meet as one row before the search, so any number of
    exact copies costs no more than one.
    """
    marked = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"),
                         fingerprints(docs, text, shingle).alias("print")).checkpoint()
    prints = marked.groupBy("print").agg(F.min("key").alias("low")).checkpoint()
    stars = star_components(near_links(prints, distance))
    named = (prints.join(stars.withColumnRenamed("a", "print"), "print", "left")
             .select("print", "low", F.coalesce("b", "print").alias("component")))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    groups = named.join(lowest, "component").select("print", "component", "component_id")
    return (marked.join(groups, "print")
            .select(F.col("key").alias(key), "text_hash",
                    F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id", "component"))


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                     distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest key.

    Of rows that share this key, the one with the smallest text hash stays, once. A document with a
    null key stays only if all of its group have none.
    """
    groups = near_duplicates(docs, text, key, shingle, distance)
    choice = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                      F.col("text_hash").alias("hash"))
    chosen = groups.groupBy("component").agg(F.min(choice).alias("chosen")).select("chosen")
    own = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                   F.xxhash64(F.col(text)).alias("hash"))
    rows = packed(docs, chosen=own)
    return (rows.join(chosen, "chosen", "left_semi").dropDuplicates(["chosen"])
            .select("row.*"))
