"""Packed token files: exact round trips, and the same ids as the tokenizer gives."""

from __future__ import annotations

import os
import struct
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee import session
from marquee.llm import packing, token_files

from .conftest import DOCUMENTS

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
with_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer file")


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700), st.data())
@settings(max_examples=200, deadline=None)
def test_packing_is_exact_for_any_numbers_and_range(numbers, data):
    packed = packing.pack(np.array(numbers, np.uint32))
    assert packing.unpack(packed).tolist() == numbers
    start, stop = data.draw(st.integers(0, 800)), data.draw(st.integers(0, 800))
    assert packing.unpack(packed, start, stop).tolist() == numbers[start:stop]


def test_packing_is_small_despite_outliers():
    numbers = np.random.default_rng(1).integers(1000, 1256, 100_000)
    numbers[::50] = 50_000
    assert len(packing.pack(numbers)) < 1.4 * len(numbers)


@cache
def shared_encoder() -> token_files.Encoder:
    with open(FILE, encoding="utf-8") as file:
        return token_files.Encoder(file.read())


@with_tokenizer
@given(st.text(st.sampled_from("aZé ²½ªµ×ſǀ9'sd.,_\n\t\r  -<|endoftext>\xa0\x85\xad漢İ"), max_size=60))
@settings(max_examples=600, deadline=None)
def test_encodes_like_the_tokenizer(text):
    encoder = shared_encoder()
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(text), "<u4").tolist() == ids
    assert np.frombuffer(encoder(text), "<u4").tolist() == ids


@with_tokenizer
def test_frequent_words_stay_known_from_task_to_task(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 8)
    with open(FILE, encoding="utf-8") as file:
        tokenizer = file.read()
    known = token_files.worker_encoder(tokenizer).known
    first = known["often"]
    for i in range(50):
        known[f"rare{i}"]
        assert known["often"] is first
        assert len(known) + len(known.earlier) <= 8
    assert token_files.worker_encoder(tokenizer).known["often"] is first


@with_tokenizer
def test_files_hold_every_document_in_order(spark, odd, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_ROW", 50)
    path = session.work_dir(spark, "token_files")
    token_files.write_token_files(odd, path, FILE, end_id=2)
    found = token_files.read_token_files(spark, path).collect()
    tokenizer = Tokenizer.from_file(FILE)
    ids = [(r["key"], r["start"], [i for i, in struct.iter_unpack("<I", r["ids"])]) for r in found]
    want = [(key, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
            for key, text, _ in DOCUMENTS]
    assert sorted(map(repr, want)) == sorted(repr((key, got)) for key, _, got in ids)
    place = 0
    ids.sort(key=lambda r: r[1])
    for _, start, got in ids:
        assert start == place
        place += len(got)
    keys = [-1 if key is None else key for key, _, _ in ids]
    assert keys == sorted(keys)


@with_tokenizer
def test_no_documents(spark, empty):
    path = session.work_dir(spark, "token_files")
    token_files.write_token_files(empty, path, FILE, end_id=2)
    assert token_files.read_token_files(spark, path).collect() == []
