"""Mixing documents of several sources to target weights.

The documents of each source are cut into blocks of equal size. Blocks are scheduled like
periodic jobs of a proportionally fair (Pfair) scheduler: block ``i`` of a source with weight
``w`` is released at slot ``floor((i - 1) / w)`` and due by slot ``ceil(i / w)``, and each slot
goes to the released block with the earliest deadline. Every prefix of the mix then holds each
source's target share to within less than one block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import packed, quoted, unpacked

BUCKET_ROWS = 10_000
PIECE_BLOCKS = 1_000
# The driver schedules so many blocks at most, and one more for each source; blocks of longer mixes have
# more rows.
MOST_BLOCKS = 1_000_000


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the proportion of the weights."""
    exact = {source: Fraction(w) for source, w in weights.items()}
    scale = math.lcm(*[w.denominator for w in exact.values()])
    return {source: int(w * scale) for source, w in exact.items()}


def schedule_cycle(shares: dict[str, int], blocks: dict[str, int] | None = None) -> dict[str, list[int]]:
    """The slots each source gets in one cycle of ``sum(shares.values())`` slots.

    Deadlines and releases repeat with every cycle, so one cycle describes the whole mix. It ends
    early when a source has used up its ``blocks``.
    """
    cycle = sum(shares.values())
    slots: dict[str, list[int]] = {source: [] for source in shares}
    waiting = [(0, source) for source in sorted(shares)]  # by release
    ready: list[tuple[int, str]] = []  # by deadline
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            block = len(slots[source]) + 1
            heapq.heappush(ready, (-(-block * cycle // shares[source]), source))
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        done = len(slots[source])
        if blocks and done == blocks[source]:
            break
        if done < shares[source]:
            heapq.heappush(waiting, (done * cycle // shares[source], source))
    return slots


def schedule(blocks: dict[str, int], shares: dict[str, int]) -> list[tuple]:
    """Phases of the mix as rows (source, first block, end block, start slot, cycle, slots).

    A phase lasts until a source has no blocks left. The others share the next phase in
    proportion to their weights. Sources without weight come when no others are left.
    """
    phases, start = [], 0
    done = dict.fromkeys(blocks, 0)
    while left := {s: n - done[s] for s, n in blocks.items() if n > done[s]}:
        active = {s: shares[s] for s in left if shares[s] > 0} or dict.fromkeys(left, 1)
        divisor = math.gcd(*active.values())
        active = {s: share // divisor for s, share in active.items()}
        slots = schedule_cycle(active, left)
        cycle = length = sum(map(len, slots.values()))
        if cycle == sum(active.values()):
            length = min((left[s] - 1) // share * cycle + slots[s][(left[s] - 1) % share] + 1
                         for s, share in active.items())
        for s, own in slots.items():
            used = length // cycle * len(own) + sum(slot < length % cycle for slot in own)
            if used:
                phases.append((s, done[s], done[s] + used, start, cycle, own))
            done[s] += used
        start += length
    return phases


def pieces(phases: list[tuple]) -> Iterator[tuple]:
    """The slot of every block, in rows (source, piece, first block, end block, slots).

    A piece is ``PIECE_BLOCKS`` blocks of a source; it has a row for each phase it lies in.
    """
    for source, first, end, start, cycle, slots in phases:
        for piece in range(first // PIECE_BLOCKS, (end - 1) // PIECE_BLOCKS + 1):
            low, high = max(first, piece * PIECE_BLOCKS), min(end, (piece + 1) * PIECE_BLOCKS)
            yield (source, piece, low, high, [
                start + turn // len(slots) * cycle + slots[turn % len(slots)]
                for turn in range(low - first, high - first)])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None,
                exponent: float = 0.5, block_rows: int | None = None,
                source: str = "source") -> DataFrame:
    """All rows of ``docs`` in mixed order, with their place in the schedule.

    ``weights`` gives target weights by source; sources it leaves out get weight 1. Without it,
    a source's weight is its row count to the power ``exponent``, which lifts small sources.
    Rows without a source form a source of their own, named by the empty string in ``weights``.

    Added columns: ``mix_block`` (number of the block in its source, from 0), ``mix_slot`` (the
    block's place in the mix) and ``mix_position`` (order of the rows, unique, from 0). They
    replace input columns of the same names. Equal rows are kept and get places of their own.
    The result is sorted by ``mix_position`` across and within partitions.

    The driver sees one count per source, and makes a schedule with one number per block. Unless
    ``block_rows`` is given, a block has 100 rows, or as many as keep the schedule within
    ``MOST_BLOCKS``. Weights are not rounded, so the shares hold however long the mix is.
    """
    spark, columns = docs.sparkSession, docs.columns
    rows = packed(docs, source=F.coalesce(F.col(source).cast("string"), F.lit("")),
                  row_hash=F.xxhash64(*[F.col(quoted(f.name)) for f in docs.schema.fields
                                        if "map<" not in f.dataType.simpleString()]))
    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    if weights is None:
        weights = {s: n ** exponent for s, n in counts.items()}
    block_rows = block_rows or max(100, -(-sum(counts.values()) // MOST_BLOCKS))
    blocks = {s: -(-n // block_rows) for s, n in counts.items()}
    phases = schedule(blocks, whole_weights({s: weights.get(s, 1.0) for s in counts}))
    plan = F.broadcast(spark.createDataFrame(
        list(pieces(phases)), "of string, of_piece long, first_block long, end_block long, slots array<long>"))
    sizes = spark.createDataFrame([(s, -(-n // BUCKET_ROWS)) for s, n in counts.items()],
                                  "source string, buckets long")

    # A source's rows are numbered in buckets of bounded size, so no task holds a whole source.
    spread = (rows.join(F.broadcast(sizes), "source")
              .withColumn("bucket", F.pmod("row_hash", "buckets")))
    earlier = (Window.partitionBy("source").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.sum("count").over(earlier)
    offsets = (spread.groupBy("source", "bucket").count()
               .select("source", "bucket", F.coalesce(before, F.lit(0)).alias("offset")))
    order = F.row_number().over(
        Window.partitionBy("source", "bucket").orderBy("row_hash")) - 1
    numbered = (spread.withColumn("number", order).join(offsets, ["source", "bucket"])
                .withColumn("number", F.col("number") + F.col("offset"))
                .withColumn("block", F.floor(F.col("number") / block_rows)))

    in_piece = ((F.col("source") == F.col("of"))
                & (F.floor(F.col("block") / PIECE_BLOCKS) == F.col("of_piece"))
                & (F.col("block") >= F.col("first_block")) & (F.col("block") < F.col("end_block")))
    slot = F.element_at("slots", (F.col("block") - F.col("first_block") + 1).cast("int"))
    placed = (numbered.join(plan, in_piece)
              .withColumn("slot", slot)
              .withColumn("position", F.col("slot") * block_rows + F.col("number") % block_rows))

    total = max(1, sum(blocks.values()) * block_rows)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // 100_000))
    mixed = unpacked(placed, columns, mix_block=F.col("block"), mix_slot=F.col("slot"),
                     mix_position=F.col("position"))
    part = F.floor(F.col("mix_position") * parts / total).cast("int")
    return mixed.repartitionById(parts, part).sortWithinPartitions("mix_position")

