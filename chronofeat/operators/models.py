"""Model table operations: registry dedupe, production choice, importance, routing,
and logistic scoring as column expressions.

A model is one table row (feature names, imputation means, scales, standardised
coefficients, intercept), so scoring is a projection: no Python UDF and no model
object leaves the JVM. The model table is small and bounded by the number of
trained models; it is broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET

MAX_BROADCAST_MODELS = 100_000
IMPORTANCE_EPS = 1e-12


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows; otherwise leave the
    join strategy to the planner."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dedupe_registry(registry: DataFrame) -> DataFrame:
    """One row per model_version; repeated registrations are identical copies."""
    return registry.dropDuplicates(["model_version"])


def production_model(promotions: DataFrame, registry: DataFrame) -> DataFrame:
    """The latest promotion of a registered version (ties: greater version text).

    Zero rows when no promotion names a registered model.
    """
    reg = dedupe_registry(registry).select("model_version", "feature_set_version")
    valid = promotions.join(reg, "model_version", "inner")
    best = valid.agg(
        F.max_by(
            F.struct("model_version", "promoted_at", "feature_set_version"),
            F.struct("promoted_at", "model_version"),
        ).alias("p")
    )
    return best.where(F.col("p").isNotNull()).select("p.model_version", "p.promoted_at", "p.feature_set_version")


def production_version(promotions: DataFrame, registry: DataFrame) -> str | None:
    """The production model version as a value (one row at most reaches the driver)."""
    rows = production_model(promotions, registry).select("model_version").take(1)
    return rows[0]["model_version"] if rows else None


def register_models(registry: DataFrame, promotions: DataFrame) -> DataFrame:
    """Deduplicated registry with promotion history and production status."""
    reg = dedupe_registry(registry)
    promo = promotions.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("times_promoted"), F.max("promoted_at").alias("last_promoted_at")
    )
    prod = production_model(promotions, registry).select(
        "model_version", F.lit(True).alias("is_production")
    )
    return (
        reg.join(promo, "model_version", "left")
        .join(prod, "model_version", "left")
        .select(
            "model_version",
            "feature_set_version",
            "trained_at",
            F.size("feature_names").cast("int").alias("feature_count"),
            F.coalesce("times_promoted", F.lit(0)).cast("bigint").alias("times_promoted"),
            "last_promoted_at",
            F.coalesce("is_production", F.lit(False)).alias("is_production"),
        )
    )


def feature_importance(registry: DataFrame) -> DataFrame:
    """abs(coef) / (sum abs(coef) + 1e-12) per model and feature, ranked per model.

    The window per model holds one row per feature of that model only.
    """
    reg = dedupe_registry(registry)
    exploded = reg.select(
        "model_version",
        F.posexplode(F.arrays_zip("feature_names", "coef")).alias("pos", "fc"),
    ).select(
        "model_version",
        F.col("fc.feature_names").alias("feature_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.abs(F.col("fc.coef")).alias("_a"),
    )
    per_model = Window.partitionBy("model_version")
    imp = exploded.withColumn(
        "importance", F.col("_a") / (F.sum("_a").over(per_model) + F.lit(IMPORTANCE_EPS))
    )
    ranked = imp.withColumn(
        "rank",
        F.row_number().over(per_model.orderBy(F.col("importance").desc(), F.col("position"))).cast("int"),
    )
    return ranked.select("model_version", "feature_name", "position", "importance", "rank")


def top_features(registry: DataFrame, top_k: int = 3) -> DataFrame:
    """Per model, the names of its top_k features by importance (ties: declared order)."""
    imp = feature_importance(registry)
    return (
        imp.where(F.col("rank") <= top_k)
        .groupBy("model_version")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "feature_name"))).alias("_l"))
        .select("model_version", F.transform("_l", lambda x: x["feature_name"]).alias("top_features"))
    )


def model_row(registry: DataFrame, model_version: str):
    """The registry row of one version, as a driver-side Row (a bounded lookup)."""
    rows = dedupe_registry(registry).where(F.col("model_version") == F.lit(model_version)).take(1)
    if not rows:
        raise ValueError(f"unknown model version {model_version!r}")
    return rows[0]


def margin_from_row(model, values: dict[str, Column]) -> Column:
    """z = intercept + sum_i coef_i * (x_i - mean_i) / scale_i for one known model,
    with the model's parameters as literals (stays inside whole-stage codegen)."""
    z = F.lit(float(model["intercept"]))
    for name, m, s, c in zip(model["feature_names"], model["mean"], model["scale"], model["coef"]):
        z = z + F.lit(float(c)) * ((values[name] - F.lit(float(m))) / F.lit(float(s)))
    return z


def margin_from_columns(values: dict[str, Column], prefix: str = "") -> Column:
    """The same margin with the model's parameters taken from array columns of the
    row (``feature_names``, ``mean``, ``scale``, ``coef``, ``intercept``), for tables
    where each row may use a different model."""
    names = list(values)
    vmap = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[values[n] for n in names]))
    fn, mean, scale, coef = (F.col(prefix + c) for c in ("feature_names", "mean", "scale", "coef"))
    return F.aggregate(
        F.sequence(F.lit(1), F.size(fn)),
        F.col(prefix + "intercept"),
        lambda acc, i: acc
        + F.element_at(coef, i) * ((F.element_at(vmap, F.element_at(fn, i)) - F.element_at(mean, i)) / F.element_at(scale, i)),
    )


def any_null(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c.isNull()
    return out


def probability(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def imputed(values: dict[str, Column], model) -> dict[str, Column]:
    """Missing values replaced by the model's imputation means."""
    means = dict(zip(model["feature_names"], model["mean"]))
    return {n: F.coalesce(c, F.lit(float(means[n]))) for n, c in values.items()}


DEFAULT_NAMES = DEFAULT_FEATURE_SET.names
