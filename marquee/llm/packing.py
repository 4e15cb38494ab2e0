"""Packing whole numbers into few bits, in blocks that can be read on their own.

Each block of numbers is stored as their distances from its smallest one (a frame of reference), with
as many bits as most distances need. The few larger distances stand in a list of exceptions, which
patches the block when it is read. An index tells where every block starts.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
# This share of a block's distances has to fit the width that the block is packed with.
FITTING = 0.9

# The first word and exception of a block, its smallest number and its width in bits.
INDEX = np.dtype([("word", "<u4"), ("exception", "<u4"), ("low", "<u4"), ("width", "<u4")])
EXCEPTION = np.dtype([("place", "u1"), ("distance", "<u4")])
HEADER = np.dtype([("numbers", "<u8"), ("words", "<u8")])


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 as bytes that ``unpack`` reads."""
    count = -(-len(numbers) // BLOCK)
    blocks = np.full(count * BLOCK, numbers[-1] if len(numbers) else 0, np.uint64)
    blocks[:len(numbers)] = numbers
    blocks = blocks.reshape(count, BLOCK)
    low = blocks.min(axis=1, initial=2**32 - 1)
    distances = blocks - low[:, None]
    fitting = int(BLOCK * FITTING)
    widths = np.searchsorted(2 ** np.arange(33, dtype=np.uint64),
                             np.partition(distances, fitting, axis=1)[:, fitting], side="right")
    block, place = np.nonzero(distances >> widths[:, None].astype(np.uint64))
    exceptions = np.empty(len(block), EXCEPTION)
    exceptions["place"], exceptions["distance"] = place, distances[block, place]
    distances[block, place] = 0

    index = np.empty(count + 1, INDEX)
    index["word"] = np.r_[0, np.cumsum(2 * widths)]
    index["exception"] = np.searchsorted(block, np.arange(count + 1))
    index["low"][:-1], index["width"][:-1] = low, widths
    index["low"][-1] = index["width"][-1] = 0
    words = np.empty(int(index["word"][-1]), "<u8")
    for width in np.unique(widths[widths > 0]).tolist():
        of = np.flatnonzero(widths == width)
        at = index["word"][of][:, None] + np.arange(2 * width)
        words[at] = _to_words(distances[of].reshape(-1, 64), width).reshape(len(of), -1)
    header = np.array([(len(numbers), len(words))], HEADER)
    return b"".join(part.tobytes() for part in (header, index, words, exceptions))


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The packed numbers from place ``start`` to ``stop``; only their blocks are decoded."""
    total, n_words = np.frombuffer(data, HEADER, 1)[0].tolist()
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.empty(0, np.uint32)
    count, at = -(-total // BLOCK), HEADER.itemsize
    index = np.frombuffer(data, INDEX, count + 1, at)
    words = np.frombuffer(data, "<u8", n_words, at := at + index.nbytes)
    exceptions = np.frombuffer(data, EXCEPTION, int(index["exception"][-1]), at + words.nbytes)

    first, last = start // BLOCK, -(-stop // BLOCK)
    wanted = index[first:last]
    distances = np.zeros((len(wanted), BLOCK), np.uint64)
    for width in np.unique(wanted["width"][wanted["width"] > 0]).tolist():
        of = np.flatnonzero(wanted["width"] == width)
        at = wanted["word"][of][:, None] + np.arange(2 * width)
        distances[of] = _from_words(words[at].reshape(-1, width), width).reshape(len(of), BLOCK)
    bounds = index["exception"][first:last + 1].astype(np.int64)
    patches = exceptions[bounds[0]:bounds[-1]]
    distances[np.repeat(np.arange(len(wanted)), np.diff(bounds)), patches["place"]] = patches["distance"]
    numbers = (distances + wanted["low"][:, None]).astype(np.uint32).ravel()
    return numbers[start - first * BLOCK:stop - first * BLOCK]


def _to_words(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values below 2**width as rows of ``width`` words of 64 bits."""
    words, columns = np.zeros((width, len(values)), np.uint64), np.ascontiguousarray(values.T)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return words.T


def _from_words(words: np.ndarray, width: int) -> np.ndarray:
    """The rows of 64 values that ``_to_words`` has packed."""
    columns, values = np.ascontiguousarray(words.T), np.empty((64, len(words)), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        values[i] = columns[word] >> np.uint64(shift)
        if shift + width > 64:
            values[i] |= columns[word + 1] << np.uint64(64 - shift)
    values &= np.uint64(2**width - 1)
    return values.T
