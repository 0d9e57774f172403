"""Align the tokens of a byte-level BPE tokenizer with those of a SentencePiece model.

Both tokenize the same bytes: a space and the text. All tokens are sorted by where they
start, and a running maximum of their ends tells where both sides have come to the same
place: there a group of tokens is complete. Within a group, every token is met with those
of the other side that it overlaps; a pair whose ranges end together is a link.

Each distinct unit of a batch (see ``subwords``) is encoded and aligned once. Links are
counted for each text before anything is shuffled, so a frequent pair is a row a text at
most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.subwords import MARK, byte_characters, encode_units, gives_back, lists, load_tokenizer, units
from chronofeat.llm.words import pieces

#: Bytes of text that a task aligns at a time; a longer text stands alone.
SLICE = 1_500_000
#: Linked pairs of ids that are broadcast (about 60 bytes each); more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


def _byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    byte = {c: b for b, c in byte_characters().items()}
    names = tokenizer.get_vocab(with_added_tokens=True)
    out = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        out[i] = bytes(byte[c] for c in name) if all(c in byte for c in name) else name.encode()
    return out


def _piece_tokens(model) -> list[bytes]:
    """The bytes of each piece; a byte piece ``<0xHH>`` is that byte."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(MARK, " ").encode() for i, n in enumerate(names)]


def _spans(ids: pa.ListArray, lengths: np.ndarray, origins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in one row, and where each token starts and ends when the i-th list starts at ``origins[i]``."""
    flat, bounds = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
    ends = np.cumsum(lengths[flat])
    before = np.concatenate([[0], ends])[bounds[:-1]]
    ends = ends + np.repeat(origins - before, np.diff(bounds))
    return flat, ends - lengths[flat], ends


def intervals_to_groups(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the intervals by start, and for each in that order the number of its group.

    A group ends where the next interval starts at or after the end of all before it.
    """
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    new[1:] = starts[order][1:] >= reached[:-1]
    return order, np.cumsum(new) - 1


def overlaps(a_starts, a_ends, b_starts, b_ends) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all tokens that share bytes; each side's tokens follow one another."""
    first = np.searchsorted(b_ends, a_starts, "right")
    counts = np.maximum(np.searchsorted(b_starts, a_ends, "left") - first, 0)
    i = np.repeat(np.arange(len(a_starts)), counts)
    offset = np.arange(len(i)) - np.repeat(np.cumsum(counts) - counts, counts)
    return i, first[i] + offset


def align_units(a_ids: pa.ListArray, b_ids: pa.ListArray, a_lengths: np.ndarray, b_lengths: np.ndarray, sizes: np.ndarray):
    """For units of ``sizes`` bytes: each one's groups as text, number of groups, and linked pairs of ids.

    Groups read ``a1,a2|b1``, each with ``;`` after it.
    """
    origins = np.concatenate([[0], np.cumsum(sizes)])
    a, a_starts, a_ends = _spans(a_ids, a_lengths, origins[:-1])
    b, b_starts, b_ends = _spans(b_ids, b_lengths, origins[:-1])
    order, group = intervals_to_groups(np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends]))
    n_groups = group[-1] + 1 if len(group) else 0

    # Each group's A tokens, then its B tokens, both in their order.
    ids, is_b = np.concatenate([a, b])[order], order >= len(a)
    by_side = np.lexsort((is_b, group))
    ids, is_b, group = ids[by_side], is_b[by_side], group[by_side]
    last = np.append(group[1:] != group[:-1], True)[: len(group)]
    turn = np.append(is_b[1:] != is_b[:-1], False)[: len(group)]
    after = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 2, np.where(turn, 1, 0))))
    written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), after, "")
    starts = np.concatenate([a_starts, b_starts])[order][by_side]
    token_bounds = np.searchsorted(np.searchsorted(origins, starts, "right") - 1, np.arange(len(sizes) + 1))
    text_ends = np.frombuffer(written.buffers()[1], np.int32)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int32)
    groups = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(np.ascontiguousarray(text_ends[token_bounds])), written.buffers()[2] or pa.py_buffer(b""))

    first = np.append(True, last[:-1])[: len(group)]
    per_unit = np.bincount(np.searchsorted(origins, starts[first], "right") - 1, minlength=len(sizes)) if n_groups else np.zeros(len(sizes), np.int64)
    i, j = overlaps(a_starts, a_ends, b_starts, b_ends)
    linked = a_ends[i] == b_ends[j]
    i, j = i[linked], j[linked]
    link_bounds = np.searchsorted(np.searchsorted(origins, a_starts[i], "right") - 1, np.arange(len(sizes) + 1))
    links = pa.ListArray.from_arrays(pa.array(link_bounds.astype(np.int32)), pa.array((a[i] << 32) | b[j]))
    return groups, per_unit, links


def _align_slice(texts: pa.Array, tokenizer, model, a_tokens: pa.BinaryArray, b_tokens: pa.BinaryArray, a_lengths, b_lengths) -> list[pa.Array]:
    coded, of = units(texts, " ")
    distinct = coded.dictionary
    a_ids = encode_units(tokenizer, distinct, a_lengths)
    # The model puts one space before whatever it encodes, but none before nothing.
    space = [model.piece_to_id(MARK)]
    b_ids = lists([ids or space for ids in model.encode([u[1:] for u in distinct.to_pylist()], num_threads=1)])
    same = gives_back(a_ids, a_tokens, distinct) & gives_back(b_ids, b_tokens, distinct)
    if not same.all():
        a_ids, b_ids = (lists([x if ok else [] for x, ok in zip(ids.to_pylist(), same)]) for ids in (a_ids, b_ids))
    sizes = pc.binary_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    groups, per_unit, links = align_units(a_ids, b_ids, a_lengths, b_lengths, sizes)

    codes, n = coded.indices.to_numpy(), len(texts)
    row = np.repeat(np.arange(n), np.diff(of))
    usable = pc.fill_null(pc.binary_length(texts), 0).to_numpy() > 0
    usable[row[~same[codes]]] = False
    codes, row = codes[usable[row]], row[usable[row]]
    of = np.searchsorted(row, np.arange(n + 1))
    total = lambda each: pa.array(np.bincount(row, each[codes], n).astype(np.int64))
    count = lambda ids: ids.value_lengths().to_numpy(zero_copy_only=False)

    text = groups.take(pa.array(codes))
    ends = np.frombuffer(text.buffers()[1], np.int32)[: len(codes) + 1] if len(codes) else np.zeros(1, np.int32)
    joined = pa.StringArray.from_buffers(n, pa.py_buffer(np.ascontiguousarray(ends[of])), text.buffers()[2] or pa.py_buffer(b""))

    # Count each text's units before opening up their links, then each pair.
    found, times = np.unique(row * len(distinct) + codes, return_counts=True) if len(codes) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    opened = links.take(pa.array(found % max(len(distinct), 1)))
    sizes = opened.value_lengths().to_numpy(zero_copy_only=False)
    pairs, of_row, times = opened.flatten().to_numpy(), np.repeat(found // max(len(distinct), 1), sizes), np.repeat(times, sizes)
    order = np.lexsort((pairs, of_row))
    pairs, of_row, times = pairs[order], of_row[order], times[order]
    new = np.ones(len(pairs), bool)
    new[1:] = (pairs[1:] != pairs[:-1]) | (of_row[1:] != of_row[:-1])
    summed = np.add.reduceat(times, np.flatnonzero(new)) if len(pairs) else times
    bounds = pa.array(np.searchsorted(of_row[new], np.arange(n + 1)).astype(np.int32))
    listed = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (pairs[new], summed.astype(np.int64))]
    return [total(count(a_ids)), total(count(b_ids)), total(per_unit), pc.utf8_rtrim(joined, ";"), *listed]


COLUMNS = ["n_a", "n_b", "n_groups", "groups", "pairs", "times"]


def align_tokens(docs: DataFrame, byte_level: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_a, n_b, n_groups, groups, pairs, times``.

    ``byte_level`` is the definition of tokenizer A (JSON of the tokenizers library, byte
    level), ``piece_model`` the file of model B. ``groups`` lists the ids of each group in
    order, ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the text's different linked pairs
    (``a << 32 | b``) and ``times`` how often each occurs. A text that is null or empty, or
    that one of the tokenizers doesn't give back byte by byte, has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        tokenizer, model = load_tokenizer(byte_level), sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        tokens = _byte_level_tokens(tokenizer), _piece_tokens(model)
        lengths = [np.array([len(t) for t in x]) for x in tokens]
        tokens = [pa.array(x, pa.binary()) for x in tokens]
        for batch in batches:
            for part in pieces(batch, "text", SLICE):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_align_slice(part.column("text"), tokenizer, model, *tokens, *lengths)], ["doc_id", *COLUMNS])

    given = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def link_support(aligned: DataFrame, key: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How well the whole corpus supports each text's links: ``key, n_links, n_best, count_sum``.

    A pair's count is the number of links that hold it. ``n_best`` counts the links whose
    pair is the most frequent one of its B id, ties included; ``count_sum`` adds up the
    counts of all links. ``key`` must tell the rows of ``aligned`` apart, which should be a
    written table: it is read twice. Texts without links have no row.
    """
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(key, F.col("x.pairs").alias("pair"), "x.times")
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("most"))
    ranked = counts.withColumn("b", b_id).join(highest, "b").select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best")).persist()
    small = ranked.count() <= broadcast_pairs
    return (
        links.join(F.broadcast(ranked) if small else ranked, "pair")
        .groupBy(key)
        .agg(F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    )
