"""Find the rows of a feature snapshot that late events made wrong, and correct them.

A late event at time t changes an entity's features only at the decision times its
windows reach: T with t <= T < t + window for a windowed feature, and every T >= t up to
the next click for a recency. Which of these hold is read off the latest late event
before each T and the old snapshot's own values, so no on-time event is looked at to
find the rows. Features are then computed again for these rows alone, from the events of
the entities they belong to.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, FeatureSet, FeatureSpec
from chronofeat.functions.timeutil import all_midnights, micros_of, utc
from chronofeat.operators.features import point_in_time_features

MEAN_TOLERANCE = 1e-9


def differs(spec: FeatureSpec, a: Column, b: Column) -> Column:
    """Whether two values of a feature differ: NULL from any number, means only beyond a relative tolerance."""
    apart = F.abs(a - b) > MEAN_TOLERANCE * F.greatest(F.abs(a), F.abs(b)) if spec.kind == "mean" else a != b
    return F.coalesce(apart, a.isNull() != b.isNull())


def old_column(name: str) -> str:
    return f"old_{name}"


def reached_rows(late: DataFrame, old: DataFrame, times: Sequence[datetime | str], feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    """The rows of the grid (entity, time) that the events in ``late`` can have changed, with their old values.

    ``old`` is the snapshot of the grid without the late events. Entities that it lacks
    come with all their times and the values of an entity without events.
    ``late`` is reduced to one row per entity and grid time before anything is joined;
    the window runs over these rows, at most one per grid time for each entity.
    """
    ordered = sorted(micros_of(t) for t in times)
    at = F.unix_micros("occurred_at")
    types = {s.event_type: f"_t{i}" for i, s in reversed(list(enumerate(feature_set.features)))}
    matches = lambda ty: F.lit(True) if ty is None else F.col("event_type") == ty
    grid_times = F.array(*[F.lit(t) for t in ordered])
    slots = (
        late.where(F.col("entity_id").isNotNull() & (at <= F.lit(ordered[-1] if ordered else 0)))
        .select("entity_id", F.size(F.filter(grid_times, lambda t: t < at)).alias("slot"), *[F.when(matches(ty), at).alias(c) for ty, c in types.items()])
        .groupBy("entity_id", "slot")
        .agg(*[F.max(c).alias(c) for c in types.values()])
    )
    so_far = Window.partitionBy("entity_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    grid = (
        slots.select("entity_id")
        .distinct()
        .select("entity_id", F.posexplode(grid_times).alias("slot", "_at"))
        .join(slots, ["entity_id", "slot"], "left")
        .select("entity_id", "_at", F.timestamp_micros("_at").alias("as_of_ts"), *[F.max(c).over(so_far).alias(c) for c in types.values()])
    )
    before = old.select("entity_id", "as_of_ts", F.lit(True).alias("_known"), *[F.col(n).alias(old_column(n)) for n in feature_set.names])

    def touched(spec: FeatureSpec) -> Column:
        latest, value = F.col(types[spec.event_type]), F.col(old_column(spec.name))
        if spec.window_us is not None:
            return latest > F.col("_at") - spec.window_us
        return latest.isNotNull() & F.coalesce(latest > F.col("_at") - F.round(value * 1_000_000), F.lit(True))

    changed = F.col("_known").isNull()
    for spec in feature_set.features:
        changed = changed | F.coalesce(touched(spec), F.lit(False))
    empty = {s.name: F.lit(0.0) if s.kind == "count" else F.lit(None).cast("double") for s in feature_set.features}
    return (
        grid.join(before, ["entity_id", "as_of_ts"], "left")
        .where(changed)
        .select("entity_id", "as_of_ts", *[F.when(F.col("_known"), F.col(old_column(n))).otherwise(empty[n]).alias(old_column(n)) for n in feature_set.names])
    )


def corrections(stored: DataFrame, late: DataFrame, old: DataFrame, times: Sequence[datetime | str], feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    """``reached_rows`` with the features as ``stored``, which has the late events too, gives them now."""
    rows = reached_rows(late, old, [utc(t) for t in times], feature_set)
    events = stored.join(rows.select("entity_id").distinct(), "entity_id", "left_semi")
    return point_in_time_features(events, rows, feature_set, midnights=all_midnights(times))


def changed_rows(corrected: DataFrame, feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    """The rows of ``corrections`` where a feature differs: ``entity_id, as_of_ts``, the old values, the new ones."""
    any_differs = F.lit(False)
    for spec in feature_set.features:
        any_differs = any_differs | differs(spec, F.col(old_column(spec.name)), F.col(spec.name))
    names = feature_set.names
    return corrected.where(any_differs).select(
        "entity_id", "as_of_ts", *[old_column(n) for n in names], *[F.col(n).alias(f"new_{n}") for n in names]
    )
