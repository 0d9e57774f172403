"""Near-duplicate classes from MinHash signatures made of hashed darts.

A text is the set of its different five-word shingles. Darts are thrown at every shingle in
an order that only its hash fixes; each dart falls on one of the signature's coordinates,
and each coordinate keeps the dart with the earliest rank. A text with W shingles needs
only the darts up to a rank in proportion to 1 / W, so most shingles of a long text are
settled by one hash. Two texts agree in a coordinate with the probability of their Jaccard
similarity, the share of their shingles that both have.

Bands of coordinates give candidate buckets. Within a bucket all texts are compared with
its smallest member, whole texts and exactly. Where that leaves a bucket in several
classes, each text outside the smallest member's class is compared with all texts of
other classes. So no similar pair that shares a bucket is missed, and a large class
never spreads out into all its pairs. Before texts are compared, a parity sketch of each
sets a lower bound to how much they differ; pairs beyond the limit by that bound go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.components import connected
from chronofeat.llm.words import mixed, pieces, shingles, spread_rows
from chronofeat.session import checkpoint_root

BANDS, ROWS = 24, 5
PARITY_LONGS = 8


def dart_signatures(units: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` dart numbers for each text; texts without units get zeros."""
    texts = len(bounds) - 1
    weight = np.diff(bounds)
    owner = spread_rows(bounds)
    signature = np.zeros((texts, size), np.uint64)
    open_texts = weight > 0
    reach = size * (np.log(size) + 2.5) / np.maximum(weight, 1)
    while open_texts.any():
        chosen = np.flatnonzero(open_texts[owner])
        key, of = units[chosen], owner[chosen]
        rank, throw = np.zeros(len(key)), 0
        cells, ranks, darts = [], [], []
        while len(key):
            # Several throws at once when few units are left.
            throws = np.arange(throw, throw + min(64, 1 + 100_000 // len(key)), dtype=np.uint64)
            throw += len(throws)
            dart = mixed(key[:, None] + (throws + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
            even = (mixed(dart) >> np.uint64(11)) * 2.0**-53
            reached = rank[:, None] - np.cumsum(np.log1p(-even), axis=1)
            near = reached <= reach[of][:, None]
            cells.append((of[:, None] * size + (dart % np.uint64(size)).astype(np.int64))[near])
            ranks.append(reached[near])
            darts.append(dart[near])
            on = near[:, -1]
            key, of, rank = key[on], of[on], reached[on, -1]
        cell, rank, dart = np.concatenate(cells), np.concatenate(ranks), np.concatenate(darts)
        order = np.lexsort((rank, cell))
        cell, dart = cell[order], dart[order]
        first = np.ones(len(cell), bool)
        first[1:] = cell[1:] != cell[:-1]
        signature.reshape(-1)[cell[first]] = dart[first]
        open_texts &= np.bincount(cell[first] // size, minlength=texts) < size  # a coordinate without a dart: throw farther
        reach = reach * 2
    return signature


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.zeros((len(signature), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::rows][:, :bands])
    return keys


def parity_sketches(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, which of 512 cells hold an odd number of its units, as 8 longs.

    The cells in which two sketches differ are at most as many as the units that only one text has.
    """
    cells, texts = 64 * PARITY_LONGS, len(bounds) - 1
    cell = spread_rows(bounds) * cells + (units % np.uint64(cells)).astype(np.int64)
    odd = np.bincount(cell, minlength=texts * cells).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(texts, PARITY_LONGS)


def may_be_similar(similarity: float) -> F.Column:
    """False only where ``a_sketch`` and ``b_sketch`` prove a similarity below the limit."""
    a, b = F.col("a_sketch"), F.col("b_sketch")
    cells = sum((F.bit_count(a["parity"][i].bitwiseXOR(b["parity"][i])) for i in range(PARITY_LONGS)), F.lit(0))
    differing = F.greatest(cells.cast("long"), F.abs(a["weight"] - b["weight"]))
    return differing <= F.lit((1 - similarity) / (1 + similarity) + 1e-9) * (a["weight"] + b["weight"])


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.reshape(-1)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            units, bounds, keys = shingles(part.column("text"))
            bands = band_keys(dart_signatures(units, bounds, BANDS * ROWS), BANDS, ROWS).view(np.int64)
            keys, weight = keys.view(np.int64), np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(weight), _lists(parity_sketches(units, bounds)), _lists(bands)],
                ["doc_id", "k1", "k2", "weight", "parity", "bands"],
            )


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``a, b`` pairs whose texts have at least that Jaccard similarity of shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, other = None, None
        for batch in batches:
            for part in pieces(batch, "a_text"):
                units, bounds, _ = shingles(part.column("a_text"))
                keep = []
                for i, b in enumerate(part.column("b").to_pylist()):
                    if b != held:
                        held, other = b, shingles(part.column("b_text").slice(i, 1))[0]
                    mine = units[bounds[i] : bounds[i + 1]]
                    common = len(np.intersect1d(mine, other, assume_unique=True))
                    keep.append(common >= similarity * (len(mine) + len(other) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_text", "b_text").mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, class_id, kept``.

    A class holds the texts that chains of links join; a link is a Jaccard similarity of
    at least ``similarity`` between the sets of five-word shingles of two whole texts. Its id is its smallest document id, and that document is kept. Words are runs
    of digits, letters and characters beyond ASCII, without regard to case in A-Z. Texts
    without words, null ones among them, are a class each. Rows repeated with one id
    share a class. Two texts at the limit of 0.8 share a bucket with probability 0.9999.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = texts.mapInArrow(_signed, f"doc_id {kind}, k1 long, k2 long, weight long, parity array<long>, bands array<long>").checkpoint()
    # Texts of the same words go on as one, under the smallest id.
    alike = (
        signed.where("weight > 0")
        .groupBy("k1", "k2")
        .agg(F.min(F.struct("doc_id", F.struct("weight", "parity").alias("sketch"), "bands")).alias("text"))
        .select("k1", "k2", F.col("text.doc_id").alias("first"), "text.sketch", "text.bands")
        .checkpoint()
    )

    def sketches(col: str) -> DataFrame:
        return alike.select(F.col("first").alias(col), F.col("sketch").alias(f"{col}_sketch"))

    buckets = alike.select("first", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("first").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = buckets.join(shared.drop("n"), "band").checkpoint()

    with_leader = members.where("first <> leader").select(F.col("first").alias("a"), F.col("leader").alias("b")).distinct()
    likely = with_leader.join(sketches("a"), "a").join(sketches("b"), "b").where(may_be_similar(similarity)).select("a", "b")
    links = similar_pairs(likely, texts, similarity).checkpoint()
    classes = connected(links)

    def placed(col: str) -> DataFrame:
        return classes.select(F.col("node").alias(col), F.col("component").alias(f"{col}_class"))

    labelled = (
        members.join(placed("first"), "first", "left")
        .join(placed("leader"), "leader", "left")
        .select("band", "first", F.coalesce("first_class", "first").alias("own"), F.coalesce("leader_class", "leader").alias("main"), "leader")
    )
    outside = labelled.where("own <> main").select("band", F.col("first").alias("b"), F.col("own").alias("b_class"))
    others = labelled.where("first <> leader").select("band", F.col("first").alias("a"), F.col("own").alias("a_class"))
    across = (
        outside.join(sketches("b"), "b")
        .join(others.join(sketches("a"), "a"), "band")
        .where((F.col("a_class") != F.col("b_class")) & may_be_similar(similarity))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    more = similar_pairs(across, texts, similarity).checkpoint()
    if more.head(1):
        classes = connected(links.union(more))
    final = alike.select("k1", "k2", "first").join(placed("first"), "first", "left").select("k1", "k2", F.coalesce("first_class", "first").alias("class"))
    return (
        signed.select("doc_id", "k1", "k2", "weight")
        .join(final, ["k1", "k2"], "left")
        .select("doc_id", F.when(F.col("weight") > 0, F.col("class")).otherwise(F.col("doc_id")).alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def drop_near_copies(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows, with all their columns, whose id is kept in its class."""
    kept = near_duplicates(docs, similarity, id_col, text_col).where("kept").select(F.col("doc_id").alias(id_col))
    return docs.join(kept.distinct(), id_col, "left_semi")
