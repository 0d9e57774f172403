"""Training sets whose labels come from the events after each decision time.

A row's label asks whether a given event follows within a horizon. Rows whose outcome
isn't known yet are left out, and so are those whose outcome reaches into the next split,
so no split learns from the time it is judged on.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, FeatureSet
from chronofeat.functions.timeutil import all_midnights, utc
from chronofeat.operators import features as FT
from chronofeat.operators import training as TR


def settled_times(times: Sequence[str | datetime], horizon: timedelta, observed_until: str | datetime,
                  split_ends: Sequence[str | datetime]) -> list[datetime]:
    """The decision times whose horizon ends by ``observed_until`` and by the end of their own split."""
    ends = [utc(e) for e in split_ends]
    return [t for t in map(utc, times) if t + horizon <= min([utc(observed_until), *(e for e in ends if t < e)])]


def followed_keys(stored: DataFrame, times: Sequence[datetime], outcome_type: str, horizon: timedelta) -> DataFrame:
    """The pairs (entity, time) with an event of ``outcome_type`` after the time and within ``horizon``.

    Each such event names the times that it answers, so nothing is sorted or joined by
    entity and repeats disappear before the shuffle.
    """
    grid = F.array(*[F.lit(t).cast("timestamp") for t in times]).cast("array<timestamp>")
    at = F.col("occurred_at")
    answered = F.filter(grid, lambda t: (t < at) & (at <= t + F.lit(horizon)))
    return stored.where(F.col("event_type") == outcome_type).select("entity_id", F.explode(answered).alias("as_of_ts")).distinct()


def outcome_training_set(
    stored: DataFrame,
    times: Sequence[str | datetime],
    outcome_type: str = "purchase",
    horizon: timedelta = timedelta(days=7),
    observed_until: str | datetime = "2025-04-01 00:00:00",
    train_end: str | datetime = TR.DEFAULT_TRAIN_END,
    val_end: str | datetime = TR.DEFAULT_VAL_END,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Features, ``label`` and ``split`` of every entity at every time whose outcome is settled.

    ``label`` is 1 if an event of exactly ``outcome_type`` follows within ``horizon`` (its
    end included), else 0. Features see events up to the time only.
    """
    kept = settled_times(times, horizon, observed_until, [train_end, val_end])
    rows = FT.point_in_time_features(stored, FT.entity_time_grid(stored, kept), feature_set, midnights=all_midnights(kept))
    followed = followed_keys(stored, kept, outcome_type, horizon).withColumn("_followed", F.lit(1))
    labeled = rows.join(followed, ["entity_id", "as_of_ts"], "left").withColumn("label", F.coalesce("_followed", F.lit(0)))
    return TR.time_split(labeled, train_end, val_end).select("entity_id", "as_of_ts", *feature_set.names, "label", "split")
