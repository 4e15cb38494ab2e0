"""Writing a corpus as token ids in compact files, and reading it back.

The files are Parquet files, so Spark commits them as a whole in any store that it can write to. A row
holds the ids of many documents on end, packed by ``packing``, with the documents' keys and sizes.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.columns import quoted
from marquee.llm.packing import pack, unpack

# A row is closed when it has this many ids; a longer document has a row of its own.
IDS_PER_ROW = 1 << 20
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 40

# Latin text, in which letters and digits are the same in any version of Unicode. Other texts are left
# to the tokenizer as a whole.
LETTERS, DIGITS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
PLAIN = re.compile("[\t\n\r\x20-\x7e¡-ɏ]*")
# How byte-level tokenizers split such a text into words.
WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{DIGITS}]+| ?[^\s{LETTERS}{DIGITS}]+"
                   r"|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if it is visible in
    Latin-1, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """The ids of words, as little-endian 32-bit numbers, for a byte-level tokenizer.

    Words are encoded as they are asked for. At most ``CACHED_WORDS`` are kept, and none of more than
    ``CACHED_LENGTH`` characters, so the memory is bounded. When half of them are new, those that were not
    asked for since the last time are forgotten, so frequent words stay.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model, self.letters = tokenizer.model, _byte_letters()
        self.packed = [struct.pack("<I", i) for i in range(max(tokenizer.get_vocab().values()) + 1)]
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            written = word.encode().decode("latin-1").translate(self.letters)
            ids = b"".join([self.packed[t.id] for t in self.model.tokenize(written)])
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS // 2:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Gives the ids of texts, as little-endian 32-bit numbers, as the tokenizer would.

    A byte-level tokenizer encodes each word of a text on its own, so the ids of the words that it has
    met are remembered.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        parts = json.loads(tokenizer)
        self.special = [t["content"] for t in parts["added_tokens"]]
        split = parts["pre_tokenizer"] or {}
        self.by_word = (parts["normalizer"] is None and parts["model"]["type"] == "BPE"
                        and split.get("type") == "ByteLevel" and split["use_regex"]
                        and not split["add_prefix_space"])
        self.known = WordIds(self.tokenizer)

    def __call__(self, text: str) -> bytes:
        if self.by_word and PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            return b"".join(map(self.known.__getitem__, WORDS.findall(text)))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str) -> Encoder:
    """The encoder of this process. A worker runs many tasks, and later ones know the words of earlier ones."""
    return Encoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, in ascending order of ``key``, to files in the new folder ``path``.

    Each document's ids are followed by ``end_id``; null texts count as empty. No special tokens are
    added, but strings of special tokens inside a text count as these. Null keys come first, and rows
    of one key follow each other in an order of their own. Other columns are ignored, and an
    empty table gives files without rows.

    ``tokenizer_file`` is read by Spark's driver and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(quoted(key)).alias("key"),
                       F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        encoder, part, before = worker_encoder(shared.value), TaskContext.get().partitionId(), 0
        keys, texts, length = [], [], 0

        def row() -> pa.RecordBatch:
            data = pack(np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()),
                "n_ids": pa.array([length], pa.int64()),
                "keys": pa.array([keys], pa.list_(key_type)),
                "sizes": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                "ids": pa.array([data], pa.binary())})

        for batch in batches:
            key_type = batch.column(0).type
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(k)
                texts.append(encoder(t.as_py()) + end)
                length += len(texts[-1]) // 4
                if length >= IDS_PER_ROW:
                    yield row()
                    before += length
                    keys, texts, length = [], [], 0
        if keys:
            yield row()

    # The text's hash lets a key with very many rows fill several partitions.
    (rows.orderBy("key", F.xxhash64("text"))
     .mapInArrow(encode, f"part int, before long, n_ids long, keys array<{kind}>, sizes array<long>, "
                         "ids binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files: ``key``, ``start`` and ``ids``.

    ``start`` is the number of ids before the document in the whole corpus, and ``ids`` holds its ids
    as little-endian unsigned 32-bit numbers.
    """
    rows = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote.
    parts = (rows.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")))
    placed = rows.join(F.broadcast(parts), "part").select(
        (F.col("start") + F.col("before")).alias("start"), "keys", "sizes", "ids")
    kind = rows.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, keys, sizes, packed = (column[i] for column in batch.columns)
                ends = np.r_[0, np.cumsum(sizes.values.to_numpy())]
                ids = unpack(packed.as_py()).astype("<u4", copy=False).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "key": keys.values, "start": pa.array(start.as_py() + ends[:-1], pa.int64()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())})

    return placed.mapInArrow(decode, f"key {kind}, start long, ids binary")
