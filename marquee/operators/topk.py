"""Exact top-k by dot product between two factor tables, computed in blocks.

Recommending the k best movies for every user is a maximum-inner-product search: any pair of user and movie
may count, but only k per user may leave the task that looked at them. The job therefore never
materialises score rows, and computes few of the scores:

- Candidates are measured from their mean, in units of their own spread. What they have in common then says
  nothing about their order, and the best of any query lie far out.
- They are cut into shells by that distance, and shells into cells of near vectors. Balls around a cell give an
  upper bound of a query's scores in it. Each query first looks where its bound is highest in the outermost shell.
  Going inwards, it looks only into cells whose bound reaches its k-th best score so far, and has no cost in shells
  that lie too near to the mean for that score. The more candidates there are, the fewer shells count.
- While the candidates fit a checked broadcast budget, every task holds all of them and emits the final lists
  of its query rows as they stream by. No score is shuffled.
- Beyond the budget the candidates are cut into slices by their distance from the mean, farthest first, each as
  large as the budget. The first slice is broadcast and gives each query a k-th best score. A later slice can
  only matter to a query if its distance allows for that score, so queries are sent, in blocks, only to the
  slices before that point. Partial lists are merged by a window over ids and scores.

Scores are float32 sums in element order, the same arithmetic as a factor model's prediction, or
float64 sums for vectors of doubles. Ties go to the smaller candidate id. A query may name candidates to skip,
such as the movies a user has seen: they are taken out inside the cell, so no pair of query and skipped
candidate is joined to the results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import DEFAULT_BROADCAST_BYTES

RESULT_SCHEMA = "qid int, rank int, cid int, score {precision}"
# So many pairs of query and candidate, most of which are never scored, keep a core busy for a second or so.
PAIRS_PER_TASK = 1_000_000_000
CELL = 256
# The outermost shell has ``SHELL`` candidates, each further one as many and ``GROWTH`` times all those outside it.
SHELL = 2048
GROWTH = 0.5
# Bounds of so many pairs of query and cell are held at once, which takes some 100 MB.
BOUNDS = 1 << 23
# Bounds are computed in float32, so they may be too low by this share.
ROUNDING = 1e-5


class Spread(NamedTuple):
    """Where vectors lie: ``x`` is at ``(x - mean) @ scale``, and ``q @ x`` is ``q @ mean + (q @ unscale) @`` that."""

    mean: np.ndarray
    scale: np.ndarray
    unscale: np.ndarray

    def places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.scale


def spread_of(n: float, sums: np.ndarray, squares: np.ndarray) -> Spread:
    """The spread of ``n`` vectors from their sum and the sum of their outer products.

    Any mean and scale give right bounds; these give close ones.
    """
    mean = sums / max(n, 1)
    variance, axes = np.linalg.eigh(squares / max(n, 1) - np.outer(mean, mean))
    units = np.sqrt(np.maximum(variance, 0))
    units = np.maximum(units, units.max() * 1e-3) if units.max() > 0 else np.ones_like(units)
    return Spread(mean, axes / units, axes * units)


def _sums(vectors: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    finite = vectors[np.isfinite(vectors).all(axis=1)].astype(np.float64)
    return len(finite), finite.sum(axis=0), finite.T @ finite


class Cells(NamedTuple):
    """Candidates in cells of near vectors; cell ``i`` has the rows from ``starts[i]`` to ``starts[i + 1]``.

    Shell ``i`` has the cells from ``shells[i]`` to ``shells[i + 1]``; the outermost is the first.

    In the places of ``spread``, a cell lies within ``radius`` around ``centre`` and within ``far`` of the mean.
    """

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    shells: np.ndarray
    spread: Spread
    centre: np.ndarray
    radius: np.ndarray
    far: np.ndarray
    longest: float


def cells_of(ids: np.ndarray, vectors: np.ndarray, size: int = CELL) -> Cells:
    """Cut the candidates into shells, and halve these at the median of the widest side down to ``size``."""
    spread = spread_of(*_sums(vectors))
    places = spread.places(vectors).astype(np.float32)
    order, starts, waiting, end = np.argsort(-_lengths(places), kind="stable"), [], [], 0
    while end < len(ids):
        waiting.append((end, min(len(ids), end + SHELL + int(GROWTH * end))))
        end = waiting[-1][1]
    shells = [start for start, _ in waiting]
    while waiting:
        start, end = waiting.pop()
        if end - start <= size:
            starts.append(start)
            continue
        part, middle = places[order[start:end]], (end - start) // 2
        side = part[:, np.argmax(part.max(axis=0) - part.min(axis=0))]
        order[start:end] = order[start:end][np.argpartition(side, middle)]
        waiting += [(start, start + middle), (start + middle, end)]
    starts, places = np.sort(starts), places[order]
    counts = np.diff(np.r_[starts, len(ids)])
    centre = np.add.reduceat(places, starts) / counts[:, None].astype(np.float32)
    radius = np.maximum.reduceat(_lengths(places - np.repeat(centre, counts, axis=0)), starts)
    far = np.maximum.reduceat(_lengths(places), starts)
    # Vectors that are not finite have no place: nothing bounds their cells.
    lost = ~np.isfinite(far + radius)
    centre[lost], radius[lost], far[lost] = 0, np.inf, np.inf
    lengths, vectors = _lengths(vectors), vectors[order]
    shells = np.r_[np.searchsorted(starts, shells), len(starts)]
    return Cells(ids[order], vectors, np.r_[starts, len(ids)], shells, spread, centre, radius.astype(np.float32),
                 far.astype(np.float32), lengths[np.isfinite(lengths)].max(initial=0))


def pair_scores(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The dot product of each row of ``q`` with the same row of ``c``, summed in element order."""
    scores = q[:, 0] * c[:, 0]
    for i in range(1, q.shape[1]):
        scores += q[:, i] * c[:, i]
    return scores


def select_top_k(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    """Keep the k best (score descending, id ascending) per row; returns rows, ids, scores, ranks."""
    if len(rows) == 0:
        return rows, ids, scores, rows
    order = np.lexsort((ids, -scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    sizes = np.diff(np.r_[starts, len(rows)])
    pos = np.arange(len(rows)) - np.repeat(starts, sizes)
    keep = pos < k
    return rows[keep], ids[keep], scores[keep], pos[keep] + 1


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))


class Search:
    """The best candidates for the rows of ``q``, with scores of at least ``least``."""

    def __init__(self, cells: Cells, q: np.ndarray, k: int, skip=None, least: np.ndarray | None = None):
        self.cells, self.q, self.k = cells, q, k
        self.kth = np.full(len(q), -np.inf, q.dtype) if least is None else least.astype(q.dtype)
        self.found = [np.empty(0, np.int64), np.empty(0, cells.ids.dtype), np.empty(0, q.dtype)]
        self.pending: list[tuple[np.ndarray, np.ndarray]] = []
        self.noted = 0
        # Matrix products add up in any order, so they differ from the scores by rounding.
        self.slack = (4 * q.shape[1] * np.finfo(q.dtype).eps * cells.longest * _lengths(q)).astype(q.dtype)
        # A query in the places of the candidates' spread, and what it has in common with all of them.
        common, placed = q @ cells.spread.mean, q @ cells.spread.unscale
        self.placed = placed.astype(np.float32)
        self.length = _lengths(placed).astype(np.float32) + np.finfo(np.float32).tiny
        self.common = (common + ROUNDING * np.abs(common) + self.slack).astype(np.float32)
        self.skipped = None
        if skip is not None:
            rows, ids = np.repeat(np.arange(len(skip)), [len(s) for s in skip]), np.concatenate([cells.ids[:0], *skip])
            by_id = np.argsort(cells.ids, kind="stable")
            place = by_id[np.minimum(np.searchsorted(cells.ids, ids, sorter=by_id), len(by_id) - 1)]
            here = np.flatnonzero(cells.ids[place] == ids)
            here = here[np.lexsort((rows[here], place[here]))]
            self.skipped = rows[here], place[here]

    def look(self, cell: int, rows: np.ndarray) -> None:
        """Note the candidates of the cell that can be among the best of ``rows``, which are in ascending order."""
        start, end = self.cells.starts[cell:cell + 2]
        scores = self.q[rows] @ self.cells.vectors[start:end].T
        if self.skipped is not None:
            of, place = self.skipped
            part = slice(*np.searchsorted(place, (start, end)))
            at = np.minimum(np.searchsorted(rows, of[part]), len(rows) - 1)
            here = rows[at] == of[part]
            scores[at[here], place[part][here] - start] = -np.inf
        least = self.kth[rows]
        if end - start > self.k and np.isneginf(least).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k] - self.slack[rows])
        high = np.flatnonzero(scores >= (least - self.slack[rows])[:, None])
        high = high[scores.ravel()[high] > -np.inf]
        row, column = np.divmod(high, end - start)
        self.pending.append((rows[row], start + column))
        self.noted += len(row)

    def settle(self) -> None:
        """Keep the k best of all candidates noted so far."""
        rows, at = (np.concatenate(x) for x in zip(*self.pending))
        self.pending.clear()
        self.noted = 0
        scores = pair_scores(self.q[rows], self.cells.vectors[at])
        high = scores >= self.kth[rows]
        new = rows[high], self.cells.ids[at[high]], scores[high]
        *self.found, ranks = select_top_k(*map(np.concatenate, zip(self.found, new)), self.k)
        last = ranks == self.k
        self.kth[self.found[0][last]] = self.found[2][last]

    def bounds(self, cells: slice, rows: np.ndarray) -> np.ndarray:
        """An upper bound of the scores in each of the cells (row) for each of the queries (column)."""
        length = self.length[rows]
        reach = np.outer(self.cells.far[cells], length)
        bound = self.cells.centre[cells] @ self.placed[rows].T
        bound += np.outer(self.cells.radius[cells], length)
        np.minimum(bound, reach, out=bound)
        reach *= ROUNDING
        bound += reach
        bound += self.common[rows]
        return bound

    def run(self):
        """Rows, ids, scores and ranks of the k best candidates of each row."""
        for start, end in pairwise(self.cells.shells):
            far = self.cells.far[start:end].max()
            rows = np.flatnonzero(far * self.length * (1 + 2 * ROUNDING) + self.common >= self.kth)
            if not len(rows):
                continue
            bound = self.bounds(slice(start, end), rows)
            for _ in range(min(2, len(bound)) if start == 0 else 0):
                best = bound.argmax(axis=0)
                order = np.argsort(best, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(best[order])) + 1):
                    self.look(best[part[0]], rows[part])
                self.settle()
                bound[best, np.arange(len(rows))] = -np.inf
            waiting = ((bound >= self.kth[rows]) & (bound > -np.inf)).sum(axis=1)
            for cell in np.argsort(-waiting)[:np.count_nonzero(waiting)]:
                part = rows[(bound[cell] >= self.kth[rows]) & (bound[cell] > -np.inf)]
                if len(part):
                    self.look(start + cell, part)
                    if self.noted > 4 * self.k * len(self.q):
                        self.settle()
            if self.pending:
                self.settle()
        return select_top_k(*self.found, self.k)


def best_of(cells: Cells, q: np.ndarray, k: int, skip=None, least: np.ndarray | None = None):
    """Rows, ids, scores and ranks of the k best candidates for each row of ``q``, some rows at a time."""
    step, found = max(1, BOUNDS // np.diff(cells.shells).max()), []
    for at in range(0, len(q), step):
        part = slice(at, at + step)
        rows, *rest = Search(cells, q[part], k, None if skip is None else skip[part],
                             None if least is None else least[part]).run()
        found.append((rows + at, *rest))
    return tuple(map(np.concatenate, zip(*found)))


def _frame(q_ids, rows, ids, scores, ranks) -> pd.DataFrame:
    return pd.DataFrame({
        "qid": q_ids[rows].astype(np.int32), "rank": ranks.astype(np.int32),
        "cid": ids.astype(np.int32), "score": scores,
    })


def _matrix(flat, rank: int, precision: str) -> np.ndarray:
    return np.asarray(flat, dtype={"float": np.float32, "double": np.float64}[precision]).reshape(-1, rank)


def _candidate_cells(candidates: DataFrame, rank: int, precision: str) -> Cells:
    """All candidates; for tables of a checked size."""
    table = candidates.select(F.col("id").cast("int"), "features").toArrow()
    return cells_of(table.column(0).to_numpy().astype(np.int64),
                    _matrix(table.column(1).combine_chunks().flatten(), rank, precision))


def _top_k_rows(cells: Broadcast, k: int, rank: int, query_block: int, precision: str):
    """Map function: final top k of query rows against all candidates."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), query_block):
                part = batch.iloc[at:at + query_block]
                q = _matrix(np.concatenate(part["features"].to_list()), rank, precision)
                skip = part["skip"].to_list() if "skip" in part else None
                yield _frame(part["id"].to_numpy(), *best_of(cells.value, q, k, skip))
    return run


def _joined(blocks: list[dict], rank: int, precision: str) -> Cells:
    """The candidates of some rows of ``_candidate_rows``."""
    return cells_of(np.concatenate([b["c_ids"] for b in blocks]).astype(np.int64),
                    _matrix(np.concatenate([b["c_feats"] for b in blocks]), rank, precision))


def _spread(candidates: DataFrame, rank: int, precision: str) -> Spread:
    """The spread of all candidates; one row of sums for each task reaches the driver."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = [0, np.zeros(rank), np.zeros((rank, rank))]
        for batch in batches:
            if len(batch):
                part = _sums(_matrix(np.concatenate(batch["features"].to_list()), rank, precision))
                total = [a + b for a, b in zip(total, part)]
        yield pd.DataFrame({"n": [total[0]], "sums": [total[1]], "squares": [total[2].ravel()]})

    parts = candidates.select("features").mapInPandas(add, "n long, sums array<double>, squares array<double>").collect()
    n, sums, squares = (sum(np.asarray(r[name]) for r in parts) for name in ("n", "sums", "squares"))
    return spread_of(n, sums, squares.reshape(rank, rank))


def _candidate_rows(candidates: DataFrame, spread: Spread, blocks: int, rank: int, precision: str) -> DataFrame:
    """The candidates as one row per block: ``cb`` (0 lies farthest out), ``c_ids``, ``c_feats``, ``far``."""
    @F.pandas_udf("double")
    def distance(features: pd.Series) -> pd.Series:
        if not len(features):
            return pd.Series([], dtype="float64")
        found = _lengths(spread.places(_matrix(np.concatenate(features.to_list()), rank, precision)))
        return pd.Series(np.where(np.isfinite(found), found, np.inf))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            block = pd.concat(parts).sort_values("id")
            vectors = _matrix(np.concatenate(block["features"].to_list()), rank, precision)
            yield pd.DataFrame({"cb": [block["cb"].iloc[0]], "c_ids": [block["id"].to_numpy()],
                                "c_feats": [vectors.ravel()], "far": [block["far"].max()]})

    ids = candidates.select(F.col("id").cast("int").alias("id"), "features").withColumn("far", distance("features"))
    placed = ids.repartitionByRange(blocks, F.desc("far"), "id").select(
        F.spark_partition_id().alias("cb"), "id", "features", "far")
    return placed.mapInPandas(pack, f"cb int, c_ids array<int>, c_feats array<{precision}>, far double")


def _first_slice(cells: Broadcast, spread: Spread, far: np.ndarray, k: int, rank: int, query_block: int,
                 precision: str):
    """Map function: query blocks with their best candidates in ``cells`` and how many later slices they need.

    ``far`` has an upper bound of the distances in ``spread`` for each later slice, in descending order.
    """
    search = _top_k_rows(cells, k, rank, query_block, precision)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), query_block):
                part = batch.iloc[at:at + query_block]
                ids = part["id"].to_numpy()
                found = pd.concat(search(iter([part])))
                last = found[found["rank"] == k].set_index("qid")["score"].reindex(ids, fill_value=-np.inf).to_numpy()
                vectors = _matrix(np.concatenate(part["features"].to_list()), rank, precision)
                common = vectors @ spread.mean
                length = _lengths(vectors @ spread.unscale) + np.finfo(np.float32).tiny
                # Rounding grows with the length of the vectors, and can lift a score a little above its bound.
                slack = ROUNDING * (np.abs(common) + _lengths(vectors) * (_lengths(spread.mean[None]) + 1))
                bound = far * length[:, None] * (1 + ROUNDING) + (common + slack)[:, None]
                reached = bound >= last[:, None]
                row = {"q_ids": ids, "q_feats": vectors.ravel(), "kth": last, "needed": int(reached.sum(axis=1).max()),
                       "f_qid": found["qid"].to_numpy(), "f_cid": found["cid"].to_numpy(),
                       "f_score": found["score"].to_numpy()}
                if "skip" in part:
                    row["q_skip"] = part["skip"].to_list()
                yield pd.DataFrame({name: [value] for name, value in row.items()})
    return run


def _later_slices(k: int, rank: int, precision: str):
    """Map function: the partial top k of query blocks in the slices that are in the same task.

    A row has either a block of queries (``q_ids``) or one of candidates (``c_ids``).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, slices = defaultdict(list), defaultdict(list)
        for batch in batches:
            for row in batch.to_dict("records"):
                (slices if row["q_ids"] is None else asked)[row["slice"], row["group"]].append(row)
        for key, rows in asked.items():
            cells = _joined(slices.pop(key), rank, precision)
            for row in rows:
                q, least = _matrix(row["q_feats"], rank, precision), np.asarray(row["kth"])
                yield _frame(np.asarray(row["q_ids"]), *best_of(cells, q, k, row.get("q_skip"), least))
    return run


# Query blocks that meet a slice of the candidates in one task.
MEETING = 64


def _top_k_in_slices(queries: DataFrame, candidates: DataFrame, k: int, rank: int, n_query: int,
                     query_block: int, slice_blocks: int, n_blocks: int, precision: str) -> DataFrame:
    """``top_k`` for candidates beyond the broadcast budget, of which ``slice_blocks`` of ``n_blocks`` fit it."""
    spark = queries.sparkSession
    spread = _spread(candidates, rank, precision)
    blocks = _candidate_rows(candidates, spread, n_blocks, rank, precision).withColumn(
        "slice", F.floor(F.col("cb") / slice_blocks).cast("int")).checkpoint()
    # One number per slice reaches the driver, and the vectors of the first slice, which fit the budget.
    n_slices = math.ceil(n_blocks / slice_blocks)
    far = np.zeros(n_slices)
    for r in blocks.groupBy("slice").agg(F.max("far").alias("far")).collect():
        far[r["slice"]] = r["far"]
    far = np.maximum.accumulate(far[::-1])[::-1]
    cells = _joined(blocks.where("slice = 0").select("c_ids", "c_feats").toPandas().to_dict("records"), rank, precision)
    skip = ["q_skip array<array<int>>" for c in queries.columns if c == "skip"]
    schema = ", ".join([f"q_ids array<int>, q_feats array<{precision}>, kth array<{precision}>, needed int",
                        f"f_qid array<int>, f_cid array<int>, f_score array<{precision}>", *skip])
    tasks = max(1, math.ceil(n_query / query_block))
    asked = queries.repartition(tasks).mapInPandas(_first_slice(
        spark.sparkContext.broadcast(cells), spread, far[1:], k, rank, query_block, precision), schema).checkpoint()
    found = asked.select(F.explode(F.arrays_zip("f_qid", "f_cid", "f_score")).alias("f")).select(
        F.col("f.f_qid").alias("qid"), F.col("f.f_cid").alias("cid"), F.col("f.f_score").alias("score"))

    # Few slices are met by more groups of queries, so that all cores count.
    cores = spark.sparkContext.defaultParallelism
    groups = max(math.ceil(tasks / MEETING), min(tasks, math.ceil(2 * cores / max(1, n_slices - 1))))
    group = F.pmod(F.xxhash64(F.col("q_ids")[0]), F.lit(groups)).alias("group")
    sent = asked.where("needed > 0").drop("f_qid", "f_cid", "f_score").select(
        "*", group, F.explode(F.sequence(F.lit(1), F.col("needed"))).alias("slice"))
    held = blocks.where("slice > 0").select(
        "slice", "c_ids", "c_feats", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1))).alias("group"))
    met = sent.drop("needed").unionByName(held, allowMissingColumns=True).repartition(
        max(1, groups * (n_slices - 1)), "slice", "group")
    later = met.mapInPandas(_later_slices(k, rank, precision), RESULT_SCHEMA.format(precision=precision))
    order = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("cid"))
    ranked = found.unionByName(later.drop("rank")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("qid", F.col("rank").cast("int"), "cid", "score")


def top_k(queries: DataFrame, candidates: DataFrame, k: int, rank: int,
          query_block: int = 4096, candidate_block: int = 8192,
          max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """For each query id, the ``k`` candidate ids with the highest float dot product.

    ``queries`` and ``candidates`` have ``id`` (integer) and ``features`` (of length ``rank``); query ids
    must be unique. If the queries' features are doubles, scores are computed in double, else in float.
    ``queries`` may have ``skip`` (array<int>, never null): candidate ids to leave out for that query.
    Returns ``qid, rank, cid, score`` with ranks 1..k ordered by score descending, then candidate
    id ascending; fewer where fewer candidates remain.
    """
    spark = queries.sparkSession
    precision = "double" if queries.schema["features"].dataType.elementType.typeName() == "double" else "float"
    schema = RESULT_SCHEMA.format(precision=precision)
    skip = ["skip"] if "skip" in queries.columns else []
    n_cand = candidates.count()
    if n_cand == 0 or k <= 0:
        return spark.createDataFrame([], schema)
    n_query = queries.count()
    cand_bytes = n_cand * ((8 if precision == "double" else 4) * rank + 16)
    if cand_bytes <= max_broadcast_bytes:
        cells = spark.sparkContext.broadcast(_candidate_cells(candidates, rank, precision))
        tasks = min(math.ceil(n_query / query_block), math.ceil(n_query * n_cand / PAIRS_PER_TASK))
        rows = queries.select(F.col("id").cast("int").alias("id"), "features", *skip).repartition(max(1, tasks))
        return rows.mapInPandas(_top_k_rows(cells, k, rank, query_block, precision), schema)
    n_blocks = math.ceil(n_cand / candidate_block)
    slice_blocks = min(n_blocks, max(1, int(max_broadcast_bytes * n_blocks / cand_bytes)))
    rows = queries.select(F.col("id").cast("int").alias("id"), "features", *skip)
    return _top_k_in_slices(rows, candidates, k, rank, n_query, query_block, slice_blocks, n_blocks, precision)
