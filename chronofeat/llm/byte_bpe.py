"""Encode texts by byte-level BPE ranks with the tokenizers library, and decode the ids.

A rank file lists tokens as bytes, best first, but not the merges that the library needs.
The merge behind each token is the pair left when its bytes are merged by all better
ranks. Bytes are mapped to characters for the library and back for decoding.

Ids are kept packed, four little-endian bytes each, as training shards store them. Each
task encodes slices of whole texts; nothing is shuffled.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.subwords import byte_characters, encode_units, load_tokenizer, units
from chronofeat.llm.words import pieces, text_bytes

#: Bytes of text that a task encodes at a time; a longer text stands alone.
SLICE = 4_000_000


def read_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank a line) by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks have gaps")
    return [ranks[i] for i in range(len(ranks))]


def _merge_behind(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(joined)
        if best >= ranks[token]:
            raise ValueError(f"no merges lead to the token {token!r}")
        i = joined.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def tokenizer_definition(tokens: list[bytes]) -> str:
    """The byte-level BPE tokenizer with these tokens by rank, as the tokenizers library stores it."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    ranks, chars = {t: i for i, t in enumerate(tokens)}, byte_characters()
    name = lambda token: "".join(chars[b] for b in token)
    merges = [tuple(map(name, _merge_behind(t, ranks))) for t in tokens if len(t) > 1]
    made = Tokenizer(models.BPE({name(t): i for t, i in ranks.items()}, merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return made.to_str()


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Numbers as binary values of four bytes each, cut at ``bounds``."""
    data = np.ascontiguousarray(values, "<u4")
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(data)])


def _character_spans(texts: pa.Array, sizes: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Each token's first character and the one after its last, in its text; the parts of a split character share it."""
    data, text_bounds = text_bytes(texts)
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    ends = np.cumsum(sizes)
    base = np.repeat(lead[text_bounds[:-1]], np.diff(bounds))
    return _packed(lead[ends - sizes + 1] - 1 - base, bounds), _packed(lead[ends] - base, bounds)


def encode(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text", spans: bool = False) -> DataFrame:
    """One row per input row: ``doc_id, n_tokens, ids``.

    ``ids`` holds the token ids packed in four bytes each; special tokens don't exist, so
    their strings are ordinary text. With ``spans``, ``starts`` and ``ends`` give each
    token's characters in the same form. A null or empty text has no tokens.
    """
    definition = tokenizer_definition(tokens)
    lengths = np.array([len(t) for t in tokens])
    extra = ["starts", "ends"] if spans else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            for part in pieces(batch, "text", SLICE):
                coded, of = units(part.column("text"))
                found = encode_units(tokenizer, coded.dictionary, lengths).take(coded.indices)
                ids = found.flatten().to_numpy()
                bounds = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])[of]
                more = _character_spans(part.column("text"), lengths[ids], bounds) if spans else ()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(bounds)), _packed(ids, bounds), *more], ["doc_id", "n_tokens", "ids", *extra])

    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, ", ".join([f"doc_id {kind}, n_tokens long, ids binary", *(f"{c} binary" for c in extra)]))


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """The rows of ``encoded`` with ``bytes`` and ``text`` in place of ``ids``.

    ``bytes`` are exactly those of the tokens. Where the ids begin or end inside a
    character, ``text`` has U+FFFD for the part that is there. Null ids stay null.
    """
    kept = [c for c in encoded.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(tokens, pa.binary())
        for batch in batches:
            packed = batch.column("ids")
            ends = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64) if len(packed) else np.zeros(1, np.int64)
            data = packed.buffers()[2]
            ids = np.frombuffer(data, "<u4", (ends[-1] - ends[0]) // 4, ends[0]) if data and ends[-1] > ends[0] else np.zeros(0, np.uint32)
            found = known.take(pa.array(ids))
            at = np.frombuffer(found.buffers()[1], np.int32)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
            bounds = at[(ends - ends[0]) // 4]
            nulls = packed.is_valid() if packed.null_count else None
            mask = pa.array(nulls).buffers()[1] if nulls is not None else None
            out = pa.Array.from_buffers(pa.binary(), len(packed), [mask, pa.py_buffer(np.ascontiguousarray(bounds)), found.buffers()[2] or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), out], [*kept, "bytes"])

    types = {f.name: f.dataType.simpleString() for f in encoded.schema}
    bytes_only = encoded.select(*kept, "ids").mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in kept), "bytes binary"]))
    return bytes_only.withColumn("text", F.make_valid_utf8(F.col("bytes").cast("string")))
