"""How far training features differ from those that serving could compute at the time.

Training sees every event that had occurred by a decision time; serving sees only those
that had also arrived. Over a fixed list of times both are sums over events: each event
goes to the few times whose windows hold it, and is counted once for training and once
more for serving if it had arrived. Everything is combined before the shuffle to one row
for each entity and time, so a busy entity is no larger than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, FeatureSet, FeatureSpec
from chronofeat.functions.timeutil import micros_of
from chronofeat.operators.backfill import differs
from chronofeat.operators.pit import exact_parts

#: A differing feature: its place in the feature set, the time's place in the list, both values.
COLUMNS = ["slot", "place", "trained", "served"]


def _matches(spec: FeatureSpec) -> Column:
    return F.lit(True) if spec.event_type is None else F.col("event_type") == spec.event_type


def _windowed(events: DataFrame, times: Column, specs: Sequence[tuple[int, FeatureSpec]]) -> DataFrame:
    """Differences of counts and means."""
    reach = F.greatest(F.lit(0), *[F.when(_matches(s), F.lit(s.window_us)) for _, s in specs])
    exact, rest = exact_parts(F.col("value"))
    placed = events.withColumns({"_reach": reach, "_exact": exact, "_rest": rest}).select(
        "entity_id", "event_type", "_at", "_arrived", "_exact", "_rest",
        F.explode(F.filter(times, lambda t: (t >= F.col("_at")) & (t < F.col("_at") + F.col("_reach")))).alias("_t"),
    )

    def value(spec: FeatureSpec, seen: Column) -> Column:
        counts = seen & _matches(spec) & (F.col("_t") < F.col("_at") + spec.window_us)
        n = F.count_if(counts)
        if spec.kind == "count":
            return n.cast("double")
        total = [F.coalesce(F.sum(F.when(counts, F.col(c))).cast("double"), F.lit(0.0)) for c in ("_exact", "_rest")]
        return F.when(n > 0, (total[0] + total[1]) / n)

    arrived = F.coalesce(F.col("_arrived") <= F.col("_t"), F.lit(False))
    both = placed.groupBy("entity_id", "_t").agg(
        *[value(s, seen).alias(f"{kind}{i}") for i, s in specs for kind, seen in (("trained", F.lit(True)), ("served", arrived))]
    )
    pairs = [F.struct(F.lit(i).alias("place"), F.col(f"trained{i}").alias("trained"), F.col(f"served{i}").alias("served"),
                      differs(s, F.col(f"trained{i}"), F.col(f"served{i}")).alias("differs")) for i, s in specs]
    slot = (F.array_position(times, F.col("_t")) - 1).cast("int").alias("slot")
    return both.select(slot, F.inline(F.array(*pairs))).where("differs").select(*COLUMNS)


def _recency(events: DataFrame, times: Column, n_times: int, place: int, spec: FeatureSpec) -> DataFrame:
    """Differences of a recency: the latest event that had occurred against the latest that had arrived.

    An event counts from the first time after it on, so one row for each entity and first
    time is enough; the window runs over those, at most one per time.
    """
    first = lambda since: F.size(F.filter(times, lambda t: t < since))
    seen = F.array(
        F.struct(first(F.col("_at")).alias("slot"), F.col("_at").alias("trained"), F.lit(None).cast("bigint").alias("served")),
        F.struct(F.when(F.col("_arrived").isNotNull(), first(F.greatest("_at", "_arrived"))).alias("slot"), F.lit(None).cast("bigint").alias("trained"), F.col("_at").alias("served")),
    )
    by_slot = Window.partitionBy("entity_id").orderBy("slot")
    so_far = by_slot.rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        events.where(_matches(spec)).select("entity_id", F.inline(seen)).where(F.col("slot") < n_times)
        .groupBy("entity_id", "slot").agg(F.max("trained").alias("trained"), F.max("served").alias("served"))
        .select("slot", F.max("trained").over(so_far).alias("trained"), F.max("served").over(so_far).alias("served"),
                F.lead("slot", 1, n_times).over(by_slot).alias("_next"))
        .where(~F.col("trained").eqNullSafe(F.col("served")))
    )
    since = lambda c: ((F.element_at(times, F.col("slot") + 1) - F.col(c)) / F.lit(1e6)).alias(c)
    each = spans.select(F.explode(F.sequence("slot", F.col("_next") - 1)).alias("slot"), "trained", "served")
    return each.select("slot", F.lit(place).alias("place"), since("trained"), since("served"))


def training_serving_skew(stored: DataFrame, times: Sequence[str | datetime], feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    """One row per time and feature: how many entities' values differ between training and serving.

    ``n_keys`` counts all stored entities, ``n_different`` those whose two values differ
    (means: by more than a relative 1e-9), ``n_null_when_served`` those that serving had no
    value for although training has. ``mean_abs_difference`` is over differing entities with
    both values. An event without arrival time never reached serving. No entities, no rows.
    """
    ordered = sorted({micros_of(t) for t in times})
    grid = F.array(*[F.lit(t) for t in ordered]).cast("array<bigint>")
    events = stored.select("entity_id", "event_type", "value", F.unix_micros("occurred_at").alias("_at"), F.unix_micros("ingested_at").alias("_arrived"))
    specs = list(enumerate(feature_set.features))
    found = [_recency(events, grid, len(ordered), i, s) for i, s in specs if s.kind == "recency"]
    windowed = [(i, s) for i, s in specs if s.kind != "recency"]
    if windowed:
        found.append(_windowed(events, grid, windowed))
    differences = found[0]
    for more in found[1:]:
        differences = differences.unionByName(more)
    measured = differences.groupBy("slot", "place").agg(
        F.count(F.lit(1)).alias("n_different"),
        F.count_if(F.col("trained").isNotNull() & F.col("served").isNull()).alias("n_null_when_served"),
        F.avg(F.abs(F.col("trained") - F.col("served"))).alias("mean_abs_difference"),
    )
    cells = stored.sparkSession.createDataFrame(
        [(j, i, t, s.name) for j, t in enumerate(ordered) for i, s in specs], "slot int, place int, at bigint, feature string"
    )
    entities = stored.agg(F.count_distinct("entity_id").alias("n")).scalar()
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (
        cells.join(measured, ["slot", "place"], "left")
        .select(F.timestamp_micros("at").alias("as_of_ts"), "feature", entities.alias("n_keys"), none("n_different"), none("n_null_when_served"), "mean_abs_difference")
        .where("n_keys > 0")
    )
