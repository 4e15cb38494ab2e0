"""The corpus jobs on whole tables: their columns, and their digests recomputed in plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from marquee.llm import decontamination, queries
FIXED = [  # kind, pattern, group with the secret, its least length
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]


def texts(spark, folder: str) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_spans_of_secrets_and_their_digest(spark, mid_dir):
    known = texts(spark, mid_dir)
    rows = queries.document_secrets(spark, mid_dir).collect()
    assert {r["doc_id"] for r in rows} == known.keys()
    assert any(r["n_assign"] + r["n_access"] + r["n_hex"] for r in rows)
    for r in rows:
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                 for order, (kind, pattern, group, least) in enumerate(FIXED)
                 for m in re.finditer(pattern, known[r["doc_id"]]) if len(m[group]) >= least]
        listed = [span for *_, span in sorted(found)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [
            sum(s.startswith(kind) for s in listed) for kind, *_ in FIXED]
        assert set(listed) <= set(r["spans"].split(",")) or not listed


def test_digest_of_benchmark_items(spark, mid_dir):
    docs, benchmark = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    items = {r["doc_id"]: r["items"] for r in decontamination.mark_contaminated(docs, benchmark).collect()}
    rows = queries.benchmark_contamination(spark, mid_dir).collect()
    assert any(r["contaminated"] for r in rows)
    for r in rows:
        found = sorted(items[r["doc_id"]])
        assert r["n_items"] == len(found)
        assert r["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_places_and_checksums_of_token_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.document_token_files(spark, small_dir).collect()}
    start = 0
    for doc, text in sorted(texts(spark, small_dir).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        assert found[doc] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
