from __future__ import annotations

import random

import numpy as np
import xxhash

from marquee.llm import simhash
from marquee.llm.components import star_components


def slow_fingerprint(text):
    said = (text or "").encode().lower().split()
    size = min(3, len(said))
    shingles = [b" ".join(said[i:i + size]) for i in range(len(said) - size + 1)] if said else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    """Smallest index reachable over fingerprints at two or fewer bits."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= 2 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def documents():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", "One", "one", "one two", " \n"]
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([5, 80, 400]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):  # a copy with some words changed
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(words))
    return texts


def test_groups_equal_brute_force(spark):
    texts = documents()
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [slow_fingerprint(t) for t in texts]
    expected = dict(enumerate(zip((f"{p:016x}" for p in prints), slow_components(prints))))
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"])
             for r in simhash.near_duplicates(rows).collect()}
    assert found == expected
    assert len({c for _, c in found.values()}) < len(texts) - 10

    kept = {r["doc_id"] for r in simhash.keep_one_of_each(rows).collect()}
    assert kept == {c for _, c in expected.values()}


def near_prints():
    """Random fingerprints, chains of small steps and one dense cluster."""
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(900)]
    for start in prints[:60]:
        for _ in range(5):
            start ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.append(start)
    centre = rng.getrandbits(64)
    return sorted(set(prints + [centre ^ (1 << i) for i in range(64)]))


def test_links_across_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 70)  # so that many groups exchange fingerprints
    prints = near_prints()
    signed = np.array(prints, dtype="u8").view("i8").tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    stars = star_components(simhash.near_links(frame, 2)).collect()
    root = {r["a"]: r["b"] for r in stars}
    groups = {}
    for p, g in zip(signed, slow_components(prints)):
        groups.setdefault(g, set()).add(p)
    found = {}
    for p in signed:
        found.setdefault(root.get(p, p), set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, groups.values()))
    assert all(root.get(min(g), min(g)) == min(g) for g in found.values())


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(4096, dtype="u8")
    codes ^= codes >> np.uint64(1)
    assert (simhash.gray_rank(codes) == np.arange(4096)).all()


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(1000, 1300)] + [(5, 1299)]
    found = star_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()
    assert {(r["a"], r["b"]) for r in found} == (
        {(i, 100) for i in range(101, 161)} | {(i, 5) for i in [7, *range(1000, 1300)]})
