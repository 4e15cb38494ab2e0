from __future__ import annotations

import math

from pyspark.sql import functions as F

from marquee.llm import mixing


def test_each_block_runs_between_release_and_deadline():
    shares = {"a": 5, "b": 3, "c": 1, "d": 2}
    cycle = sum(shares.values())
    slots = mixing.schedule_cycle(shares)
    assert sorted(s for own in slots.values() for s in own) == list(range(cycle))
    for source, own in slots.items():
        for block, slot in enumerate(own):
            assert block * cycle // shares[source] <= slot
            assert slot < math.ceil((block + 1) * cycle / shares[source])


def test_mix_holds_every_row_once_and_stays_within_a_block(spark):
    sizes, weights, block = {"x": 9_000, "y": 700, "z": 333, "": 100}, {"x": 1, "y": 5, "z": 3, "": 1}, 10
    rows = spark.range(sum(sizes.values())).select(F.col("id").alias("doc_id"), F.expr(
        "case when id < 9000 then 'x' when id < 9700 then 'y' when id < 10033 then 'z' end").alias("source"))
    mixed = mixing.mix_sources(rows, weights, block_rows=block).collect()
    assert sorted(r["doc_id"] for r in mixed) == list(range(sum(sizes.values())))
    places = [r["mix_position"] for r in mixed]
    assert places == sorted(set(places))
    seen, total = dict.fromkeys(sizes, 0), sum(weights.values())
    for slots, r in enumerate(mixed[:900:block], 1):  # all sources last that long
        seen[r["source"] or ""] += 1
        assert all(abs(seen[s] - slots * weights[s] / total) < 1 for s in sizes)


def test_sources_left_share_the_rest_by_weight():
    phases = mixing.schedule({"a": 2, "b": 40, "c": 40}, {"a": 1, "b": 1, "c": 2})
    placed = {}
    for source, first, end, start, cycle, slots in phases:
        for block in range(first, end):
            turn = block - first
            placed[start + turn // len(slots) * cycle + slots[turn % len(slots)]] = source
    assert sorted(placed) == list(range(82))
    assert [placed[s] for s in range(8, 38)].count("c") == 20


def test_long_mix_keeps_the_requested_weights():
    weights = {"big": 1 / 3, "rare": 0.0001} | {f"s{i}": math.sqrt(i + 2) / 100 for i in range(18)}
    total = sum(weights.values())
    phases = mixing.schedule(dict.fromkeys(weights, 20_000), mixing.whole_weights(weights))
    first = [p for p in mixing.pieces(phases) if p[4][0] < 40_000]
    placed = {slot: source for source, *_, slots in first for slot in slots}
    seen = dict.fromkeys(weights, 0)
    for slot in range(40_000):
        seen[placed[slot]] += 1
        assert all(abs(n - (slot + 1) * weights[s] / total) < 1.000001 for s, n in seen.items())


def test_sources_without_weight_come_last():
    phases = mixing.schedule({"a": 3, "b": 2}, mixing.whole_weights({"a": 0, "b": 0.5}))
    assert [(p[0], p[4]) for p in mixing.pieces(phases)] == [("b", [0, 1]), ("a", [2, 3, 4])]
