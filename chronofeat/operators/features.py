"""The versioned entity features at decision keys, and the tables derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.featureset import (
    DAY_US,
    DEFAULT_FEATURE_SET,
    DEFAULT_WARNINGS,
    FeatureSet,
    FeatureSpec,
)
from chronofeat.functions.fingerprint import feature_vector_id
from chronofeat.functions.timeutil import daily_midnights, utc
from chronofeat.operators.pit import window_aggregates

FEATURE_COLUMNS = DEFAULT_FEATURE_SET.names


def warnings_array(feature_set: FeatureSet = DEFAULT_FEATURE_SET):
    """Warnings of a computed vector, in declared order, for the NULL features that carry one."""
    present = set(feature_set.names)
    items = [F.when(F.col(n).isNull(), F.lit(w)) for n, w in DEFAULT_WARNINGS if n in present]
    if not items:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*items))


def point_in_time_features(
    stored: DataFrame,
    keys: DataFrame,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    entity_col: str = "entity_id",
    time_col: str = "as_of_ts",
    keep_aux: bool = False,
    midnights: bool = False,
) -> DataFrame:
    """Key rows (repeats and extra columns kept) with the feature set's values at
    each key's time, ``feature_set_version`` and ``warnings`` (';'-joined).

    Set ``midnights`` for keys that all lie on UTC midnights, as a daily grid's do."""
    df = window_aggregates(stored, keys, feature_set.features, entity_col, time_col, midnights=midnights)
    aux = [c for c in df.columns if "__" in c]
    if not keep_aux:
        df = df.drop(*aux)
    key_cols = [c for c in keys.columns]
    return df.select(
        *key_cols,
        F.lit(feature_set.version).alias("feature_set_version"),
        *feature_set.names,
        F.concat_ws(";", warnings_array(feature_set)).alias("warnings"),
        *([c for c in aux] if keep_aux else []),
    )


def rolling_mean(stored: DataFrame, keys: DataFrame, event_type: str = "interaction", window_us: int = 7 * DAY_US) -> DataFrame:
    spec = FeatureSpec("value_mean", "mean", event_type, window_us)
    df = window_aggregates(stored, keys, [spec])
    return df.withColumnRenamed("value_mean__n", "n")


def rolling_count_by_type(stored: DataFrame, keys: DataFrame, event_type: str | None = "click", window_us: int = 7 * DAY_US) -> DataFrame:
    return window_aggregates(stored, keys, [FeatureSpec("count", "count", event_type, window_us)])


def rolling_count(stored: DataFrame, keys: DataFrame, window_us: int = DAY_US) -> DataFrame:
    return rolling_count_by_type(stored, keys, None, window_us)


def recency(stored: DataFrame, keys: DataFrame, event_type: str = "click") -> DataFrame:
    df = window_aggregates(stored, keys, [FeatureSpec("recency_seconds", "recency", event_type, None)])
    return df.withColumnRenamed("recency_seconds__last", "last_click_at").select(
        *keys.columns, "last_click_at", "recency_seconds"
    )


def feature_vectors(stored: DataFrame, keys: DataFrame, feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    """Features as one array in declared order, with the names and a fingerprint."""
    df = point_in_time_features(stored, keys, feature_set)
    cols = [F.col(n) for n in feature_set.names]
    return df.select(
        *keys.columns,
        F.array(*[F.lit(n) for n in feature_set.names]).alias("feature_names"),
        F.array(*cols).alias("features"),
        feature_vector_id(cols).alias("feature_vector_id"),
    )


def entity_time_grid(stored: DataFrame, as_of_times: Sequence[datetime | str], among: DataFrame | None = None) -> DataFrame:
    """Every stored entity paired with every as-of time (including times before
    its first event). The times are a fixed parameter list, expanded in place
    with ``explode`` rather than joined.

    The entity list is small next to its expansion, so adaptive execution would
    merge it into very few partitions and the whole grid would be generated by a
    handful of tasks; it is spread over the session's shuffle partition count
    first. The count-based repartition is on a hash of the id: one on the id
    itself would be folded into the distinct's own shuffle, which adaptive
    execution merges again.

    With ``among``, a table of ``entity_id`` and ``as_of_ts``, only the grid's rows that it
    names are returned. They are found from its side, without expanding the grid.
    """
    times = [F.lit(utc(t)).cast("timestamp") for t in as_of_times]
    if among is not None:
        named = among.select("entity_id", "as_of_ts").where(F.col("as_of_ts").isin(times)).distinct()
        return named.join(stored.select("entity_id").distinct(), "entity_id", "left_semi")
    parts = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entities = stored.select("entity_id").distinct().repartition(parts, F.xxhash64("entity_id"))
    return entities.select("entity_id", F.explode(F.array(*times).cast("array<timestamp>")).alias("as_of_ts"))


def default_daily_times() -> list[datetime]:
    """Every UTC midnight from 2025-01-02 to 2025-04-01 inclusive."""
    return daily_midnights("2025-01-02", "2025-04-01")


def latest_features(stored: DataFrame, feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    """Features of each entity at its own last event time (the online cache row)."""
    keys = stored.groupBy("entity_id").agg(F.max("occurred_at").alias("as_of_ts"))
    return point_in_time_features(stored, keys, feature_set)
