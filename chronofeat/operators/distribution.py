"""Exact empirical-distribution building blocks that scale with the data.

A running sum over all sorted values of a group would run in one task per group.
Instead, distinct values are first counted (combined map-side), then cut into
ordered buckets at approximate quantiles of the group (a bounded-memory sketch).
Running sums are taken within (group, bucket) and each bucket is offset by the
totals of the group's earlier buckets, a table of at most ``n_buckets`` rows per
group. The result is exact; only the bucket boundaries are approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def value_buckets(values: DataFrame, group: str, value: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group, strictly increasing approximate quantile cut points (``cuts``)."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    return values.groupBy(group).agg(
        F.array_sort(F.array_distinct(F.percentile_approx(value, probs, 10_000))).alias("cuts")
    )


def cumulative_counts(
    counts: DataFrame,
    group: str,
    value: str,
    weight_cols: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """For a table with one row per distinct (group, value) and count columns, add
    ``cum_<w>``: the sum of ``w`` over the group's rows with value <= this value."""
    cuts = value_buckets(counts, group, value, n_buckets)
    with_b = counts.join(F.broadcast(cuts), group, "inner").withColumn(
        "_bk", F.size(F.filter(F.col("cuts"), lambda c: c < F.col(value)))
    ).drop("cuts")
    totals = with_b.groupBy(group, "_bk").agg(*[F.sum(w).alias(f"_t_{w}") for w in weight_cols])
    prior = Window.partitionBy(group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        group,
        "_bk",
        *[F.coalesce(F.sum(f"_t_{w}").over(prior), F.lit(0)).alias(f"_o_{w}") for w in weight_cols],
    )
    running = Window.partitionBy(group, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_b.join(F.broadcast(offsets), [group, "_bk"], "inner")
    return joined.select(
        *counts.columns,
        *[(F.col(f"_o_{w}") + F.sum(w).over(running)).alias(f"cum_{w}") for w in weight_cols],
    )


def exact_quantiles(values: DataFrame, group: str, value: str, probs: Sequence[float],
                    n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group and probability q, the quantile with linear interpolation between
    order statistics at position h = (n - 1) q; from the upper neighbour when the
    fraction is at least 0.5, which keeps the result exact at the ends.

    Returns (group, q, quantile). The order statistics are found by joining the
    requested ranks (a small table) to the cumulative counts of distinct values.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    cum = cumulative_counts(counts, group, value, ["c"], n_buckets)
    n = values.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    qs = n.select(group, "_n", F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("q"))
    qs = qs.select(
        group,
        "q",
        ((F.col("_n") - 1) * F.col("q")).alias("_h"),
    ).select(group, "q", "_h", F.floor("_h").cast("bigint").alias("_lo"), F.ceil("_h").cast("bigint").alias("_hi"))
    ranks = qs.select(group, "q", F.col("_lo").alias("_r"), F.lit("lo").alias("_side")).unionByName(
        qs.select(group, "q", F.col("_hi").alias("_r"), F.lit("hi").alias("_side"))
    )
    hit = cum.join(
        F.broadcast(ranks),
        (cum[group] == ranks[group]) & (cum["cum_c"] - cum["c"] <= ranks["_r"]) & (ranks["_r"] < cum["cum_c"]),
        "inner",
    ).select(cum[group].alias(group), "q", "_side", F.col(value).alias("_v"))
    piv = hit.groupBy(group, "q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_b"),
    )
    out = piv.join(qs.select(group, "q", "_h", "_lo"), [group, "q"], "inner")
    t = F.col("_h") - F.col("_lo")
    diff = F.col("_b") - F.col("_a")
    lerp = F.when(t >= 0.5, F.col("_b") - diff * (F.lit(1.0) - t)).otherwise(F.col("_a") + diff * t)
    return out.select(group, "q", lerp.alias("quantile"))
