"""Cut whole texts into words and hash runs of words, a batch of texts at a time.

These helpers work on Arrow and numpy arrays inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Byte classes: all but white space, and digits, letters and everything beyond ASCII.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in row slices of at most ``max_bytes`` of text each (a longer text stands alone)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = 0, 0
    for i, n in enumerate(sizes):
        if total and total + n > max_bytes:
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += int(n)
    if start < batch.num_rows:
        yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 bounds of the n texts. Null counts as empty."""
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    if not len(flat) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(flat) + 1, np.int64)
    return np.frombuffer(flat.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and the n + 1 bounds of the n texts in that list."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # The word's bytes stay together when all other bytes are taken out.
    offsets = np.zeros(len(starts) + 1, np.int32)
    if len(starts):
        np.cumsum(np.add.reduceat(inside, starts, dtype=np.int32), out=offsets[1:])
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return found, np.searchsorted(starts, bounds)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process."""
    coded = words.dictionary_encode()
    if not len(coded.dictionary):
        return np.zeros(0, np.uint64)
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return known[coded.indices.to_numpy()]


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive items; runs may cross texts, callers leave those out."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * _FACTOR + hashes[i : i + n]
    return mixed(total)


def spread_rows(bounds: np.ndarray) -> np.ndarray:
    """For each item of the list that ``bounds`` cuts into texts, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def shingles(texts: pa.Array, length: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``length`` lower-cased words, the bounds of the texts in them, and 2 keys a text.

    Each different shingle of a text is given once, however often the text repeats it. A
    text with fewer words, but not none, is one shingle. The keys are equal for equal
    sequences of words.
    """
    words, bounds = split_words(texts, ALPHANUMERIC, lower=True)
    hashes, sizes = word_hashes(words), np.diff(bounds)
    padded = np.where(sizes > 0, np.maximum(sizes, length), 0)
    ends = np.concatenate([[0], np.cumsum(padded)])
    place = np.arange(len(hashes)) + np.repeat(ends[:-1] - bounds[:-1], sizes)
    line = np.zeros(ends[-1], np.uint64)
    line[place] = hashes
    at = (place - np.repeat(ends[:-1], sizes)).astype(np.uint64)
    keys = np.zeros((len(sizes), 2), np.uint64)
    for i, factor in enumerate((_FACTOR, np.uint64(0xC2B2AE3D27D4EB4F))):
        sums = np.concatenate([[0], np.cumsum(mixed(hashes ^ mixed((at + np.uint64(1)) * factor)), dtype=np.uint64)]).astype(np.uint64)
        keys[:, i] = mixed(sums[bounds[1:]] - sums[bounds[:-1]])
    counts = np.where(padded > 0, padded - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    out = np.concatenate([[0], np.cumsum(counts)])
    runs = run_hashes(line, length)[np.arange(out[-1]) + np.repeat(ends[:-1] - out[:-1], counts)] if out[-1] else np.zeros(0, np.uint64)
    order = np.lexsort((runs, text))
    runs = runs[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[fresh], np.concatenate([[0], np.cumsum(fresh)])[out], keys
