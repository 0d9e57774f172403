"""Whiten embeddings by the weighted covariance of their distinct vectors.

Entries are put on a grid first: ``x = floor(64 c) + 1000000``. Equal vectors are grouped
and each distinct one is taken once, with its number of copies (or one) as its weight, for
the sums, the covariance and the whitening. The results are joined back to the rows, so a
vector with any number of copies costs no more than another.

Sums are exact integers. Before anything is multiplied, the mean is taken off: first its
whole part, then the exact remainder, so the large offset costs no digits. Tasks reduce
their vectors to one matrix of the dimensions' products; only sums of these reach the
driver, which finds the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.session import workspace

STEPS, OFFSET = 64, 1_000_000
SCHEMA = "{id}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def grid_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, x``: the vectors on the grid. Those null, empty, or with null or non-finite entries are left out."""
    usable = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    given = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    kept = given.where((F.size("v") > 0) & F.forall("v", usable))
    return kept.select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy().reshape(len(x), -1)


def _summed(groups: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all tasks of ``part(vectors, weights)``, an array of fixed length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column("x")), batch.column("weight").to_numpy())
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    parts = groups.select("x", "weight").mapInArrow(run, f"at long, value {kind}")
    rows = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    return rows.sort_values("at")["value"].to_numpy()


def whiten(rows: DataFrame, components: int = 32, count_copies: bool = True, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each usable row and each of the first ``components`` components, by falling variance:

    - ``n``: the fit list's size: all usable vectors, or the distinct ones without ``count_copies``
    - ``deviation``: sum over the dimensions of (n x - S)^2, exact, S being the fit list's sums
    - ``whitened``: x - S/n along the component, over its standard deviation
    - ``explained``: the component's share of the variance
    - ``identity_error``: how far the whitened fit list's covariance is from the identity

    A component has its greatest entry positive. One without variance has null in
    ``whitened`` and doesn't count for ``identity_error``. Rows repeated in the table are
    repeated in the result. Vectors of different lengths are refused. An empty table, or
    one without usable vectors, gives no rows.
    """
    spark, folder = rows.sparkSession, workspace(rows.sparkSession, "whitening")
    given = grid_vectors(rows, id_col, vector_col)
    key = lambda x: F.struct(F.xxhash64(x).alias("a"), F.xxhash64(F.lit("second key"), x).alias("b"))
    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("long")
    given.groupBy("x").agg(weight.alias("weight")).write.parquet(folder)
    groups = spark.read.parquet(folder)
    schema = SCHEMA.format(id=f"vec_id {given.schema['vec_id'].dataType.simpleString()}")
    lengths = groups.agg(F.min(F.size("x")).alias("low"), F.max(F.size("x")).alias("high"), F.sum("weight").alias("n")).first()
    if lengths.n is None:
        return spark.createDataFrame([], schema)
    if lengths.low != lengths.high:
        raise ValueError(f"vectors of {lengths.low} to {lengths.high} entries")
    n, size = lengths.n, lengths.low

    sums = _summed(groups, lambda x, w: w @ x, "long")
    whole, rest = sums // n, sums % n
    centred = lambda x: (x - whole) - rest / n

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        c = centred(x)
        return (c * w[:, None]).T @ c

    covariance = _summed(groups, products, "double").reshape(size, size) / n
    variances, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(variances))])
    trace = float(np.trace(covariance))
    varies = variances > trace * size * np.finfo(float).eps
    scaled = vectors[:, varies] / np.sqrt(variances[varies])

    def whitened_products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        y = centred(x) @ scaled
        return (y * w[:, None]).T @ y

    rank = int(varies.sum())
    error = float(np.abs(_summed(groups, whitened_products, "double").reshape(rank, rank) / n - np.eye(rank)).max()) if rank else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                y, off = centred(x) @ scaled, x - whole
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * rank)
                columns = [batch.column("key"), pa.ListArray.from_arrays(ends, pa.array(y.ravel())), pa.array((off * off).sum(1)), pa.array(off @ rest)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "y", "squares", "crossed"])

    # (n x - S)^2 summed up is n^2 squares - 2 n crossed + rest^2, with x and S less the mean's whole part.
    exact = lambda number: F.lit(Decimal(int(number))).cast("decimal(38,0)")
    deviation = exact(n) * exact(n) * F.col("squares").cast("decimal(38,0)") - exact(2 * n) * F.col("crossed").cast("decimal(38,0)") + exact(sum(int(r) ** 2 for r in rest))
    done = groups.select(key(F.col("x")).alias("key"), "x").mapInArrow(apply, "key struct<a:long,b:long>, y array<double>, squares long, crossed long")
    done = done.select("key", "y", deviation.cast("decimal(38,0)").alias("deviation"))
    shares = F.array(*[F.lit(float(v / trace) if trace else 0.0) for v in np.maximum(variances, 0)])
    return (
        given.select("vec_id", key(F.col("x")).alias("key"))
        .join(done, "key")
        .select("vec_id", "deviation", "y", F.posexplode(shares).alias("at", "explained"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            F.get("y", F.col("at")).alias("whitened"),
            "explained",
            F.lit(error).alias("identity_error"),
        )
    )
