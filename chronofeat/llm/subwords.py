"""Cut texts where no tokenizer joins anything, and look tokens up by their bytes.

A unit is a run of spaces with what follows it up to the next such run. Byte-level BPE
splits a text before a space that follows other than white space, and pieces that carry
the word mark only at their start never go on after it. Each distinct unit of a batch is
therefore encoded once, whole texts of any length are put together from their units, and
the result is the same as that of encoding each text as a whole.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronofeat.llm.words import text_bytes

SPACE = 0x20
MARK = "▁"


def _ends_white_space() -> np.ndarray:
    """For a byte and the one before it, whether a white-space character ends there."""
    ends = np.zeros((256, 256), bool)
    for c in range(0x3001):
        if chr(c).isspace():
            *before, last = chr(c).encode()
            ends[before[-1] if before else slice(None), last] = True
    return ends


ENDS_WHITE_SPACE = _ends_white_space()


def units(texts: pa.Array, lead: str = "") -> tuple[pa.DictionaryArray, np.ndarray]:
    """The units of all texts, each text with ``lead`` before it, and the n + 1 bounds of the n texts in them."""
    if lead:
        empty = pa.scalar("", pa.large_string())
        texts = pc.binary_join_element_wise(pa.scalar(lead, pa.large_string()), pc.fill_null(texts.cast(pa.large_string()), ""), empty)
    data, bounds = text_bytes(texts)
    begins = data == SPACE
    before = np.zeros(len(data) + 2, np.uint8)
    before[2:] = data
    begins &= ~ENDS_WHITE_SPACE[before[:-2], before[1:-1]]
    begins[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    cut = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
    return cut.dictionary_encode(), np.searchsorted(starts, bounds)


def lists(of: list[list[int]]) -> pa.ListArray:
    """Lists of numbers as one Arrow array."""
    sizes = np.fromiter(map(len, of), np.int64, len(of))
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(of), np.int64, ends[-1])))


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: visible Latin-1 ones
    for themselves, the others in turn for those from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def load_tokenizer(definition: str):
    """A tokenizer of the tokenizers library that works in its own task's thread alone."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_str(definition)
    loaded.encode_special_tokens = True  # their strings are ordinary text
    return loaded


def _encoded(tokenizer, texts: list[str]) -> pa.ListArray:
    return lists([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def encode_units(tokenizer, distinct: pa.StringArray, lengths: np.ndarray, at_once: int = 500) -> pa.ListArray:
    """The ids of each unit, without special tokens. ``lengths`` has the bytes of each token.

    Units are encoded many at a time, end to end, and their ids told apart by their bytes.
    Those that end in white space, which could join the next one's, stand alone, and so do
    all if the tokenizer doesn't give back their bytes.
    """
    texts = distinct.to_pylist()
    alone = np.array([t[-1:].isspace() for t in texts], bool)
    order = np.argsort(alone, kind="stable")
    ordered, n = [texts[i] for i in order], int((~alone).sum())
    ids = _encoded(tokenizer, ["".join(ordered[i : min(i + at_once, n)]) for i in range(0, n, at_once)] + ordered[n:]).values
    token_ends = np.concatenate([[0], np.cumsum(lengths[ids.to_numpy()])])
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(distinct).to_numpy(zero_copy_only=False)[order])])
    bounds = np.searchsorted(token_ends, ends)
    if token_ends[-1] != ends[-1] or (token_ends[bounds] != ends).any():
        return _encoded(tokenizer, texts)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), ids).take(pa.array(np.argsort(order)))


def gives_back(ids: pa.ListArray, tokens: pa.BinaryArray, distinct: pa.StringArray) -> np.ndarray:
    """For each unit, whether its tokens' bytes are its own."""
    token_ends = np.concatenate([[0], np.cumsum(pc.binary_length(tokens).to_numpy()[ids.values.to_numpy()])])
    sizes = np.diff(token_ends[ids.offsets.to_numpy()])
    same = sizes == pc.binary_length(distinct).to_numpy(zero_copy_only=False)
    at = pa.array(np.flatnonzero(same))
    written, _ = text_bytes(distinct.take(at))
    found = tokens.take(ids.take(at).flatten()).buffers()[2]  # the taken tokens, end to end
    wrong = np.flatnonzero(np.frombuffer(found, np.uint8, len(written)) != written) if len(written) else []
    same[at.to_numpy()[np.searchsorted(np.cumsum(sizes[same]), wrong, "right")]] = False
    return same
