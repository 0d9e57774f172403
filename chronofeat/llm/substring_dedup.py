"""Remove passages that occur earlier in the corpus, with suffix trees split by prefix.

Every word starts a suffix. Only suffixes whose first ``length`` words occur again meet
in a deep inner node of the corpus' suffix tree, and such a node's suffixes are the
occurrences of a maximal repeat's window. The tree is built in parts:

1. Each window names one of its six-word pieces, the one with the smallest hash. Equal
   windows name equal pieces, so a suffix whose piece is named at one place only cannot
   be in a deep node. These sparse pieces are counted to leave such suffixes out.
2. The remaining suffixes are written as paths: codes of their first 5, 10 and
   ``length`` words. Ranges of paths, cut wherever a range has its share of suffixes,
   are prefixes of varying length; each range is one memory-sized, sorted subtree.
3. A pass along each sorted subtree finds its deep nodes. The first suffix of a node is
   the earliest occurrence; all others repeat it. A node too large for one range goes on
   in the next; such nodes are settled by comparing the ends of the ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.exact_dedup import exact_groups
from chronofeat.llm.words import pieces, run_hashes, split_words, spread_rows, word_hashes
from chronofeat.session import checkpoint_root, workspace

PIECE = 6
#: So many small rows, ids or removed ranges of about 50 bytes each, are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: The end of a range that covers any text.
WHOLE = 2**31 - 1


def _named_pieces(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window inside one text: its first word, the hash of the piece it names and that piece's place."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = run_hashes(hashes, PIECE)
    best, place = runs[:n].copy(), np.arange(n)
    for i in range(1, length - PIECE + 1):
        less = runs[i : i + n] < best
        best[less] = runs[i : i + n][less]
        place[less] = np.flatnonzero(less) + i
    text = spread_rows(bounds)
    at = np.flatnonzero(text[:n] == text[length - 1 :])
    return at, best[at], place[at]


def _repeated_pieces(docs: DataFrame, copies: DataFrame, length: int, kind: str) -> DataFrame:
    """``doc_id, named``: the pieces of each document that the corpus without ``copies`` has at two places or more.

    A document counts its own places of a piece beforehand, so a line that it repeats is one row.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words, bounds = split_words(part.column("text"))
                at, piece, place = _named_pieces(word_hashes(words), bounds, length)
                new = np.ones(len(at), bool)
                new[1:] = place[1:] != place[:-1]
                of, piece = spread_rows(bounds)[at[new]], piece[new]
                order = np.lexsort((piece, of))
                of, piece = of[order], piece[order]
                first = np.ones(len(of), bool)
                first[1:] = (of[1:] != of[:-1]) | (piece[1:] != piece[:-1])
                places = np.diff(np.append(np.flatnonzero(first), len(of)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of[first])), pa.array(piece[first].view(np.int64)), pa.array(places)], ["doc_id", "piece", "places"]
                )

    named = docs.mapInArrow(name, f"doc_id {kind}, piece long, places long").join(copies, "doc_id", "left_anti")
    again = named.groupBy("piece").agg(F.sum("places").alias("n")).where("n > 1").select("piece")
    return named.join(again, "piece").groupBy("doc_id").agg(F.collect_set("piece").alias("named"))


def _suffixes(texts: DataFrame, length: int, kind: str) -> DataFrame:
    """``path, leaf, doc_id, at``: the suffixes that may repeat, as codes of their first words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words, bounds = split_words(part.column("text"))
                hashes = word_hashes(words)
                at, piece, _ = _named_pieces(hashes, bounds, length)
                sought = part.column("named")
                known = np.unique(sought.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
                at = at[np.isin(piece, known)]
                path = (run_hashes(hashes, 5)[at] >> np.uint64(48) << np.uint64(16)) | (run_hashes(hashes, 10)[at] >> np.uint64(48)) if len(at) else np.zeros(0, np.uint64)
                leaf = run_hashes(hashes, length)[at] if len(at) else np.zeros(0, np.uint64)
                of = spread_rows(bounds)[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(path.astype(np.uint32).view(np.int32)), pa.array(leaf.view(np.int64)), part.column("doc_id").take(pa.array(of)), pa.array((at - bounds[of]).astype(np.int32))],
                    ["path", "leaf", "doc_id", "at"],
                )

    return texts.mapInArrow(cut, f"path int, leaf long, doc_id {kind}, at int")


def _deep_nodes(suffixes: DataFrame, kind: str) -> DataFrame:
    """``doc_id, at`` of every suffix but the earliest in each deep node."""
    order = ["path", "leaf", "doc_id", "at"]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        marked = lambda rows, role: rows.append_column("role", pa.array([role] * rows.num_rows, pa.string()))
        for batch in batches:
            if not batch.num_rows:
                continue
            path, leaf = batch.column("path").to_numpy(), batch.column("leaf").to_numpy()
            again = np.zeros(len(path), bool)
            again[1:] = (path[1:] == path[:-1]) & (leaf[1:] == leaf[:-1])
            if last is None:
                yield marked(batch.slice(0, 1), "first")
            else:
                again[0] = path[0] == last.column("path")[0].as_py() and leaf[0] == last.column("leaf")[0].as_py()
            yield marked(batch.filter(pa.array(again)), "again")
            last = batch.slice(len(path) - 1, 1)
        if last is not None:
            yield marked(last, "last")

    walked = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(walk, f"path int, leaf long, doc_id {kind}, at int, role string")
    at_end = F.col("role") != "again"
    folder = workspace(suffixes.sparkSession, "repeats")
    walked.select(F.when(at_end, F.col("path")).alias("path"), F.when(at_end, F.col("leaf")).alias("leaf"), "doc_id", "at", "role").write.parquet(folder)
    found = suffixes.sparkSession.read.parquet(folder)
    ends = found.where("role = 'last'").select("path", "leaf", F.struct("doc_id", "at").alias("end"))
    going_on = found.where("role = 'first'").join(ends, ["path", "leaf"]).where(F.col("end") < F.struct("doc_id", "at")).select("doc_id", "at")
    return found.where("role = 'again'").select("doc_id", "at").union(going_on.distinct())


def _ranges(repeats: DataFrame, length: int, kind: str) -> DataFrame:
    """``doc_id, begins, ends``: the words that a document's repeated windows cover, as ranges."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins, ends = [], []
            for starts in batch.column("starts"):
                at = np.unique(starts.values.to_numpy())
                gaps = np.flatnonzero(np.diff(at) > length) + 1
                begins.append(at[np.append(0, gaps)])
                ends.append(at[np.append(gaps, len(at)) - 1] + length)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(begins, pa.list_(pa.int32())), pa.array(ends, pa.list_(pa.int32()))], ["doc_id", "begins", "ends"])

    return repeats.groupBy("doc_id").agg(F.collect_list("at").alias("starts")).mapInArrow(merge, f"doc_id {kind}, begins array<int>, ends array<int>")


def remove_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_removed, kept_text, kept_sha256``.

    A word goes if a window of ``length`` words of its document covers it whose words
    also start earlier: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the input. Words are runs of characters other than white
    space; a null text has none. The kept words are joined by one space. Ids must be
    unique: rows repeated with one id are judged by all their texts together.
    """
    if length < 10:
        raise ValueError("windows need 10 words at least")
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    # An identical text with a smaller id already starts every window of a later copy, which needs no tree.
    copies = exact_groups(texts).where("not kept").select("doc_id").distinct().checkpoint()
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    named = _repeated_pieces(texts, copies, length, kind)
    repeats = _deep_nodes(_suffixes(texts.join(named, "doc_id"), length, kind), kind)
    removed = _ranges(repeats, length, kind).union(copies.select("doc_id", F.array(F.lit(0)), F.array(F.lit(WHOLE)))).checkpoint()
    if (removed.agg(F.sum(F.size("begins"))).first()[0] or 0) <= BROADCAST_ROWS:
        removed = F.broadcast(removed)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                words, bounds = split_words(part.column("text"))
                removed, kept = [], []
                for i, (begins, ends) in enumerate(zip(part.column("begins"), part.column("ends"), strict=True)):
                    own = words.slice(bounds[i], bounds[i + 1] - bounds[i])
                    gone = 0
                    if begins.is_valid and len(own) >= length:
                        stays = np.ones(len(own), bool)
                        for begin, end in zip(begins.as_py(), ends.as_py(), strict=True):
                            stays[begin:end] = False
                        gone = int(len(own) - stays.sum())
                        own = own.filter(pa.array(stays))
                    removed.append(gone)
                    kept.append(" ".join(own.to_pylist()))
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in kept]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
                )

    return texts.join(removed, "doc_id", "left").mapInArrow(keep, f"doc_id {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string")
