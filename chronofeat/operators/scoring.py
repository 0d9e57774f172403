"""Batch scoring, cache lookup, serving-time feature resolution and request scoring.

Batch and serving share the feature definitions of ``features``; serving differs
only in filling missing computed values from a fresh cached row of the same
feature-set version, and in per-request overrides.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, FeatureSet
from chronofeat.functions.fingerprint import feature_vector_id
from chronofeat.functions.timeutil import micros_of
from chronofeat.operators import models as M
from chronofeat.operators.features import point_in_time_features, warnings_array

CACHE_COLUMNS = ["feature_set_version", "last_updated_at", "as_of_ts"]
STALE_WARNING = "stale_online_projection"
MISMATCH_WARNING = "online_feature_set_version_mismatch"
PARTIAL_WARNING = "partial_feature_vector"
FUTURE_ROW_WARNING = "online_row_after_decision_time"


def score_columns(model, values: dict[str, Column]) -> dict[str, Column]:
    """prediction (-1 when any value is missing), proba_neg, proba_pos for one model."""
    missing = M.any_null(list(values.values()))
    z = M.margin_from_row(model, values)
    p = M.probability(z)
    return {
        "prediction": F.when(missing, F.lit(-1)).when(z > 0, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "proba_neg": F.when(~missing, F.lit(1.0) - p),
        "proba_pos": F.when(~missing, p),
    }


def batch_score(
    stored: DataFrame,
    keys: DataFrame,
    model,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    entity_col: str = "entity_id",
    time_col: str = "as_of_ts",
    midnights: bool = False,
) -> DataFrame:
    """Score every key on freshly computed point-in-time features with one model."""
    feats = point_in_time_features(stored, keys, feature_set, entity_col, time_col, midnights=midnights)
    names = feature_set.names
    values = {n: F.col(n) for n in names}
    sc = score_columns(model, values)
    return feats.select(
        F.col(entity_col).alias("entity_id"),
        F.col(time_col).alias("as_of_ts"),
        F.lit(model["model_version"]).alias("model_version"),
        sc["prediction"].alias("prediction"),
        sc["proba_neg"].alias("proba_neg"),
        sc["proba_pos"].alias("proba_pos"),
        feature_vector_id([F.col(n) for n in names]).alias("feature_vector_id"),
        *[F.col(n).alias(f"feat_{n}") for n in names],
    )


def lookup_latest(keys: DataFrame, online: DataFrame, feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    """Each key row with its cached online row, if any (exact entity_id match)."""
    cached = online.select(
        "entity_id",
        F.lit(True).alias("found"),
        "feature_set_version",
        "last_updated_at",
        F.col("as_of_ts").alias("cached_as_of_ts"),
        *feature_set.names,
    )
    return keys.join(cached, "entity_id", "left").select(
        *keys.columns,
        F.coalesce("found", F.lit(False)).alias("found"),
        "feature_set_version",
        "last_updated_at",
        "cached_as_of_ts",
        *feature_set.names,
    )


def cache_staleness(
    online: DataFrame,
    now: str | datetime,
    stale_seconds: float = 86400.0,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Health of the online cache at ``now``, one row per cached feature-set version.

    Uses the resolver's own rules: a row is stale when it was written more than
    ``stale_seconds`` before ``now``, and servable when it is fresh and of
    ``feature_set``'s version (only such rows may fill missing serving values).
    ``n_incomplete`` counts rows with a NULL feature, which leave a gap even when
    used. The table is scanned once and counted per version, combined map-side.
    """
    now_us = micros_of(now)
    stale_us = int(round(stale_seconds * 1_000_000))
    age_us = F.lit(now_us) - F.unix_micros("last_updated_at")
    stale = age_us > F.lit(stale_us)
    servable = ~stale & (F.col("feature_set_version") == F.lit(feature_set.version))
    incomplete = M.any_null([F.col(n) for n in feature_set.names])
    per_version = online.groupBy("feature_set_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(stale).alias("n_stale"),
        F.count_if(~stale).alias("n_fresh"),
        F.count_if(servable).alias("n_servable"),
        F.count_if(incomplete).alias("n_incomplete"),
        F.min("last_updated_at").alias("oldest_update"),
        F.max("last_updated_at").alias("newest_update"),
    )
    return per_version.select(
        "feature_set_version",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_rows", "n_stale", "n_fresh", "n_servable", "n_incomplete")],
        "oldest_update",
        "newest_update",
        ((F.lit(now_us) - F.unix_micros("oldest_update")) / F.lit(1e6)).alias("max_age_seconds"),
    )


def resolve_features(
    stored: DataFrame,
    keys: DataFrame,
    online: DataFrame,
    now: str | datetime,
    stale_seconds: float = 86400.0,
    strict: bool = False,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    entity_col: str = "entity_id",
    time_col: str = "as_of_ts",
) -> DataFrame:
    """Serving features: always recomputed, then only NULLs filled from a usable
    cached row (present, not stale at ``now``, same feature-set version and, when
    ``strict``, describing a time no later than the key's)."""
    names = feature_set.names
    computed = point_in_time_features(stored, keys, feature_set, entity_col, time_col).drop("warnings")
    computed = computed.withColumn("_warn", warnings_array(feature_set)).drop("feature_set_version")
    cache = online.select(
        F.col("entity_id").alias("_ce"),
        F.col("feature_set_version").alias("_cv"),
        F.unix_micros("last_updated_at").alias("_cu"),
        F.col("as_of_ts").alias("_cts"),
        *[F.col(n).alias(f"_c_{n}") for n in names],
    )
    j = computed.join(cache, computed[entity_col] == cache["_ce"], "left")
    found = F.col("_ce").isNotNull()
    stale = found & ((F.lit(micros_of(now)) - F.col("_cu")) > F.lit(int(round(stale_seconds * 1_000_000))))
    same = found & (F.col("_cv") == F.lit(feature_set.version))
    usable = found & ~stale & same
    after = F.lit(False)
    if strict:
        after = usable & (F.col("_cts") > F.col(time_col))
        usable = usable & ~after
    filled = {n: F.when(usable, F.coalesce(F.col(n), F.col(f"_c_{n}"))).otherwise(F.col(n)) for n in names}
    used = F.array_compact(
        F.array(*[F.when(usable & F.col(n).isNull() & F.col(f"_c_{n}").isNotNull(), F.lit(n)) for n in names])
    )
    partial = usable & M.any_null(list(filled.values()))
    extra = F.array_compact(
        F.array(
            F.when(after, F.lit(FUTURE_ROW_WARNING)),
            F.when(~after & found & stale, F.lit(STALE_WARNING)),
            F.when(~after & found & ~same, F.lit(MISMATCH_WARNING)),
            F.when(partial, F.lit(PARTIAL_WARNING)),
        )
    )
    return j.select(
        *[c for c in keys.columns],
        *[filled[n].alias(n) for n in names],
        F.when(usable, used).otherwise(F.array().cast("array<string>")).alias("used_online_keys"),
        (~usable).alias("recomputed_full"),
        F.concat(F.col("_warn"), extra).alias("warnings"),
    )


def override_values(overrides: Column, names: list[str], current: dict[str, Column]) -> tuple[dict[str, Column], Column]:
    """Per-request override by exact feature name; the last entry of a repeated name wins,
    a NULL override value included. Returns the values and the overridden names."""
    out = {}
    flags = []
    for n in names:
        matches = F.filter(F.coalesce(overrides, F.array().cast(overrides_type())), lambda x: x["name"] == F.lit(n))
        hit = F.size(matches) > 0
        out[n] = F.when(hit, F.element_at(matches, -1)["value"]).otherwise(current[n])
        flags.append(F.when(hit, F.lit(n)))
    return out, F.array_compact(F.array(*flags))


def overrides_type() -> str:
    return "array<struct<name:string,value:double>>"


def apply_overrides(resolved_requests: DataFrame, names: list[str]) -> DataFrame:
    """Resolved request rows with overrides applied; adds ``overridden``."""
    vals, flags = override_values(F.col("feature_overrides"), names, {n: F.col(n) for n in names})
    return resolved_requests.withColumns({**vals, "overridden": flags})


def route_models(requests: DataFrame, registry: DataFrame, production: str | None, feature_set_version: str = "1.0.0") -> DataFrame:
    """Requests with the model they name (empty text means none) or production,
    and the routing status."""
    reg = M.broadcast_if_small(
        M.dedupe_registry(registry).select(
            F.col("model_version").alias("_mv"),
            F.col("feature_set_version").alias("model_feature_set_version"),
            "feature_names",
            "mean",
            "scale",
            "coef",
            "intercept",
        ),
        M.MAX_BROADCAST_MODELS,
    )
    requested = F.when(F.col("model_version") != F.lit(""), F.col("model_version"))
    resolved = F.coalesce(requested, F.lit(production).cast("string"))
    r = requests.withColumn("resolved_model", resolved)
    j = r.join(reg, r["resolved_model"] == reg["_mv"], "left")
    status = (
        F.when(F.col("resolved_model").isNull(), F.lit("no_model"))
        .when(F.col("_mv").isNull(), F.lit("unknown_model"))
        .when(F.col("model_feature_set_version") != F.lit(feature_set_version), F.lit("version_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.withColumn("route_status", status).drop("_mv")


def score_requests(
    stored: DataFrame,
    requests: DataFrame,
    online: DataFrame,
    registry: DataFrame,
    production: str | None,
    now: str | datetime,
    stale_seconds: float = 86400.0,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Answer each request: route its model, resolve features at its decision time,
    apply its overrides, then score. Status is the routing status unless 'ok', then
    'missing_features' when an overridden value is NULL."""
    names = feature_set.names
    routed = route_models(requests, registry, production, feature_set.version)
    resolved = resolve_features(
        stored,
        routed,
        online,
        now,
        stale_seconds,
        feature_set=feature_set,
        time_col="decision_time",
    )
    ov = apply_overrides(resolved, names)
    vals = {n: F.col(n) for n in names}
    missing = M.any_null(list(vals.values()))
    status = F.when(F.col("route_status") != "ok", F.col("route_status")).when(missing, F.lit("missing_features")).otherwise(F.lit("ok"))
    z = M.margin_from_columns(vals)
    p = M.probability(z)
    ok = F.col("status") == "ok"
    fp_ok = F.col("status").isin("ok", "missing_features")
    return ov.withColumn("status", status).select(
        "request_id",
        "status",
        F.col("resolved_model").alias("model_version"),
        F.lit(feature_set.version).alias("feature_set_version"),
        F.when(ok, F.when(z > 0, F.lit(1)).otherwise(F.lit(0))).cast("int").alias("prediction"),
        F.when(ok, F.array(F.lit(1.0) - p, p)).alias("probabilities"),
        F.when(fp_ok, feature_vector_id([F.col(n) for n in names])).alias("feature_vector_id"),
        F.when(F.col("route_status") == "ok", F.col("warnings")).alias("warnings"),
    )


def serving_path_score(
    stored: DataFrame,
    keys: DataFrame,
    online: DataFrame,
    model,
    now: str | datetime,
    stale_seconds: float = 86400.0,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Score keys on serving-resolved features (the online half of a comparison)."""
    names = feature_set.names
    res = resolve_features(stored, keys, online, now, stale_seconds, feature_set=feature_set)
    sc = score_columns(model, {n: F.col(n) for n in names})
    return res.select(
        "entity_id",
        "as_of_ts",
        sc["prediction"].alias("prediction_online"),
        sc["proba_pos"].alias("proba_pos_online"),
        *[F.col(n).alias(f"feat_{n}") for n in names],
    )
