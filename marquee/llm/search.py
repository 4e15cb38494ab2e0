"""Ranked search for texts in a corpus, by the words that they share.

The index consists of segments, each with the postings of some thousand documents. For a set of queries
two kinds of lists are computed from it: the impact of every query term in its documents, and for pairs
of terms of one query the documents that hold both, with their joint impact. A search then skips the
documents whose terms, bounded pair by pair, cannot reach the best ones found. Two terms that never
meet in a document count only once in such a bound, which a sum of single maxima would not see.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.columns import quoted
from marquee.llm.packing import pack, unpack

# A segment is closed when it has so many bytes of text; a longer document has a segment of its own.
SEGMENT_BYTES = 16_000_000
# The queries are searched for in rounds of about so many bytes, which are sent to all workers.
QUERY_BYTES = 16_000_000

# Maps bytes of UTF-8: A to Z to lower case, and everything in ASCII but letters and digits to a blank.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def write_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the segments of an index of all texts to the new folder ``path``.

    Null and empty texts have no terms. Repeated keys are documents of their own.
    """
    rows = docs.select(F.col(quoted(key)).alias("key"),
                       F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In the order of the keys, so that the first of equally good documents has the least key.
            batch = batch.take(pc.sort_indices(batch, sort_keys=[("key", "ascending")]))
            texts = batch.column("text").cast(pa.large_binary())
            number = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SEGMENT_BYTES
            bounds = [*np.flatnonzero(np.diff(number, prepend=-1)), len(number)]
            for start, stop in zip(bounds, bounds[1:]):
                yield segment(batch.column("key")[start:stop], texts[start:stop].to_pylist())

    (rows.mapInArrow(segments, f"keys array<{kind}>, lengths binary, n_docs long, n_terms long, "
                               "terms array<binary>, sizes binary, docs binary, tfs binary")
     .write.parquet(path))


def segment(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    """One row: the postings of some documents, term by term."""
    found = [terms_of(t) for t in texts]
    lengths = np.array([len(f) for f in found])
    coded = pa.array(chain.from_iterable(found), pa.binary()).dictionary_encode()
    places = coded.indices.to_numpy().astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), lengths)
    places, tfs = np.unique(places, return_counts=True)
    sizes = np.bincount(places // len(texts), minlength=len(coded.dictionary))
    return pa.RecordBatch.from_pydict({
        "keys": pa.ListArray.from_arrays([0, len(keys)], keys), "lengths": [pack(lengths)],
        "n_docs": [int((lengths > 0).sum())], "n_terms": [int(lengths.sum())],
        "terms": pa.ListArray.from_arrays([0, len(sizes)], coded.dictionary),
        "sizes": [pack(sizes)], "docs": [pack(places % len(texts))], "tfs": [pack(tfs)]})


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


@dataclass(frozen=True)
class Queries:
    """Queries as numbers of ``terms``, heaviest first, with the weights of these and all their pairs."""

    terms: pa.Array
    weights: np.ndarray
    queries: list[list[int]]
    pairs: dict[tuple[int, int], int]
    n_docs: int
    n_terms: int

    def impacts(self, tfs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How much a term counts in documents, in millionths of its weight.

        It grows with the term's frequency there, more slowly in longer documents.
        """
        slack = 10 + 90 * lengths * self.n_docs // self.n_terms
        return 1_000_000_000 * tfs // (1000 * tfs + 8 * slack)


def pairs_of(query: list[int]) -> list[tuple[int, int]]:
    """Neighbours in the order of weight: rare terms that seldom meet are paired with each other."""
    return list(zip(query[::2], query[1::2]))


def weigh(index: DataFrame, texts: list[str | None]) -> Queries:
    """The queries' terms with weights from their document frequencies in the index."""
    found = [sorted(set(terms_of((t or "").encode()))) for t in texts]
    terms = pa.array(sorted(set().union(*found)), pa.binary())
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for row in rows_of(batches):
            at = pc.index_in(row["terms"].values, value_set=shared.value)
            here = at.is_valid().to_numpy(zero_copy_only=False)
            total[at.drop_null().to_numpy()] += unpack(row["sizes"].as_py())[here]
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(term, pa.int64()), "n": total[term]})

    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    df = np.zeros(len(terms), np.int64)
    for term, n in (index.select("terms", "sizes").mapInArrow(frequencies, "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):
        df[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1)))
                        for n in df.tolist()], np.int64)
    number = {t: i for i, t in enumerate(terms.to_pylist())}
    queries = [sorted((number[t] for t in terms if df[number[t]]), key=lambda i: (-weights[i], i))
               for terms in found]
    pairs = dict.fromkeys(chain.from_iterable(map(pairs_of, queries)))
    return Queries(terms, weights, queries, {p: i for i, p in enumerate(pairs)}, n_docs or 0, n_terms or 0)


def write_lists(index: DataFrame, queries: Queries, path: str) -> None:
    """Write the impacts of the queries' terms and pairs in each segment to the new folder ``path``."""
    shared = index.sparkSession.sparkContext.broadcast(queries)
    kind = index.schema["keys"].dataType.simpleString()

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for row in rows_of(batches):
            starts = np.r_[0, np.cumsum(unpack(row["sizes"].as_py()), dtype=np.int64)]
            docs, tfs = (unpack(row[c].as_py()).astype(np.int64) for c in ("docs", "tfs"))
            lengths = unpack(row["lengths"].as_py()).astype(np.int64)
            at = pc.fill_null(pc.index_in(known.terms, value_set=row["terms"].values), -1).to_pylist()
            single = []
            for i, weight in zip(at, known.weights):
                of = slice(starts[i], starts[i + 1]) if i >= 0 else slice(0)
                single.append((docs[of], weight * known.impacts(tfs[of], lengths[docs[of]])))
            joint = []
            for a, b in known.pairs:
                both, in_a, in_b = np.intersect1d(single[a][0], single[b][0], assume_unique=True,
                                                  return_indices=True)
                joint.append((both, single[a][1][in_a] + single[b][1][in_b]))
            out = {"keys": pa.ListArray.from_arrays([0, len(row["keys"].values)], row["keys"].values)}
            for name, found in (("term", single), ("pair", joint)):
                out |= {f"{name}_sizes": [np.array([len(d) for d, _ in found], "<i8").tobytes()],
                        f"{name}_docs": [np.concatenate([[], *(d for d, _ in found)]).astype("<i4").tobytes()],
                        f"{name}_impacts": [np.concatenate([[], *(s for _, s in found)]).astype("<i8")
                                            .tobytes()]}
            yield pa.RecordBatch.from_pydict(out)

    binary = ", ".join(f"{n}_{c} binary" for n in ("term", "pair") for c in ("sizes", "docs", "impacts"))
    index.mapInArrow(lists, f"keys {kind}, {binary}").write.parquet(path)


def read_lists(row: dict, name: str) -> list[tuple[np.ndarray, np.ndarray]]:
    ends = np.cumsum(np.frombuffer(row[f"{name}_sizes"].as_py(), "<i8"))[:-1]
    return list(zip(np.split(np.frombuffer(row[f"{name}_docs"].as_py(), "<i4"), ends),
                    np.split(np.frombuffer(row[f"{name}_impacts"].as_py(), "<i8"), ends)))


def best_in_segment(query: list[int], single: list, joint: list, pairs: dict, k: int, least: int,
                    n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a segment that score at least ``least`` and are among its ``k`` best.

    Terms are taken pair by pair, in the order of what a pair can add to a score at most. As soon as the
    remaining pairs together cannot lift a new document to the threshold, only documents already met are
    looked at, and of these only the ones that can still reach it.
    """
    def top(terms) -> int:
        return max((int(single[t][1].max()) for t in terms if len(single[t][1])), default=0)

    units = []
    for terms in [*pairs_of(query), *([query[-1:]] if len(query) % 2 else [])]:
        bound = top(terms)
        if len(terms) == 2 and len(both := joint[pairs[tuple(terms)]][1]):
            bound = max(bound, int(both.max()))
            if len(both) >= k:  # so many documents have at least this score
                least = max(least, int(np.partition(both, -k)[-k]))
        units.append((bound, terms))
    units.sort(key=lambda u: -u[0])
    rest = sum(bound for bound, _ in units)
    scores, alive = np.zeros(n_docs, np.int64), None
    for bound, terms in units:
        if alive is None and rest < least:
            alive = np.flatnonzero(scores)
        if alive is not None:
            if len(alive) > k:
                least = max(least, int(np.partition(scores[alive], -k)[-k]))
            alive = alive[scores[alive] + rest >= least]
            if not len(alive):
                break
        for t in terms:
            scores[single[t][0]] += single[t][1]
        rest -= bound
    found = np.flatnonzero(scores) if alive is None else alive
    found = found[scores[found] >= least]
    found = found[np.lexsort((found, -scores[found]))][:k]
    return found, scores[found]


def search(spark: SparkSession, index_path: str, queries: DataFrame, lists_path: str, k: int = 10,
           item: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents for each row of ``queries``: ``item``, ``rank``, ``key`` and ``score``.

    A document's score is the sum of what the query's terms count in it, each term once. Only scores
    above zero are returned, equal ones in the order of the documents' keys, nulls last. Queries
    without a text, or with terms that no document has, give no rows; repeated rows are queries of their
    own. The lists that the search precomputes are written to the new folder ``lists_path``.
    """
    index = spark.read.parquet(index_path)
    asked = queries.select(F.col(quoted(item)).alias("item"), F.col(quoted(text)).alias("text"),
                           F.xxhash64(F.col(quoted(item)), F.col(quoted(text))).alias("h"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = size // QUERY_BYTES + 1
    items, keys = (s.dataType.simpleString() for s in (asked.schema["item"], index.schema["keys"]))
    key = index.schema["keys"].dataType.elementType.simpleString()
    results = spark.createDataFrame([], f"query string, item {items}, key {key}, score long")
    for number in range(rounds):
        rows = asked.where(F.pmod("h", F.lit(rounds)) == number).toArrow()
        known = weigh(index, rows["text"].to_pylist())
        write_lists(index, known, f"{lists_path}/{number}")
        shared = spark.sparkContext.broadcast((known.queries, known.pairs, rows["item"].combine_chunks()))
        found = spark.read.parquet(f"{lists_path}/{number}").mapInArrow(
            searching(shared, number, k), results.schema)
        results = results.union(found)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return (results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item", "rank", "key", "score"))


def searching(shared, number: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, pairs, items = shared.value
        reached = [np.ones(1, np.int64)] * len(queries)  # the best scores of this task so far
        for row in rows_of(batches):
            keys, single, joint = row["keys"].values, read_lists(row, "term"), read_lists(row, "pair")
            for i, query in enumerate(queries):
                least = int(reached[i][0]) if len(reached[i]) >= k else 1
                docs, scores = best_in_segment(query, single, joint, pairs, k, least, len(keys))
                reached[i] = np.sort(np.r_[reached[i], scores])[-k:]
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array([f"{number}:{i}"] * len(docs), pa.string()),
                    "item": items.take(pa.array([i] * len(docs), pa.int64())),
                    "key": keys.take(pa.array(docs)), "score": pa.array(scores, pa.int64())})
    return run
