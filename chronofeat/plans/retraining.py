"""Choose a model's settings on later data, and promote a new model only if it beats the one in production."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, FeatureSet
from chronofeat.functions.timeutil import ts_lit, utc
from chronofeat.operators import backtest as BT
from chronofeat.operators import models as M
from chronofeat.operators import training as TR
from chronofeat.sources.stores import MODEL_TABLE_SCHEMA, ModelStore, new_job_id

#: A new model has to lower the log loss by more than this to replace the old one.
MIN_GAIN = 1e-6
METRICS = ("accuracy", "precision", "recall", "log_loss")


def _register(models: ModelStore, version: str, fit: BT.GroupFit, dataset_version: str, metrics: dict[str, float],
              settings: dict[str, float], feature_set: FeatureSet) -> None:
    size = sum(abs(c) for c in fit.coef) + M.IMPORTANCE_EPS
    row = (
        version, feature_set.feature_set_id, feature_set.version, dataset_version, feature_set.names, fit.mean, fit.scale, fit.coef,
        fit.intercept, datetime.now(timezone.utc), metrics, {n: abs(c) / size for n, c in zip(feature_set.names, fit.coef)}, settings,
    )
    models.register(models.spark.createDataFrame([row], MODEL_TABLE_SCHEMA))


TUNING_SCHEMA = (
    "strength double, history_days int, n_train bigint, coef array<double>, intercept double, "
    "val_log_loss double, chosen boolean, test_log_loss double, test_accuracy double"
)


def tune_model(
    models: ModelStore,
    labeled: DataFrame,
    strengths: Sequence[float] = (0.01, 1.0, 100.0),
    history_days: Sequence[int] = (14, 28, 60),
    train_end: str | datetime = TR.DEFAULT_TRAIN_END,
    val_end: str | datetime = TR.DEFAULT_VAL_END,
    model_version: str | None = None,
    dataset_version: str = "ds-default",
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Fit every pair of strength and length of history, and register the one with the lowest loss on the validation period.

    One row per pair. All pairs are fitted in the same passes over ``labeled``, which is
    kept for the time of the call. Losses are compared to 4 decimals; ties go to the smaller
    strength, then the shorter history. Only the chosen model meets the test period. Pairs
    whose rows can't train a model have no coefficients and are never chosen; without
    validation rows none is.
    """
    names = feature_set.names
    pairs = sorted(product({float(s) for s in strengths}, {int(d) for d in history_days}))
    split = TR.time_split(labeled, train_end, val_end).where(F.col("split").isNotNull()).select("as_of_ts", "split", "label", *names).persist()
    try:
        starts = [F.when(F.col("as_of_ts") >= ts_lit(utc(train_end) - timedelta(days=days)), F.lit(g)) for g, (_, days) in enumerate(pairs)]
        train = split.where("split = 'train'").withColumn(BT.GROUP, F.explode(F.array_compact(F.array(*starts))))
        fits = BT.fit_groups(train, len(pairs), [s for s, _ in pairs], names)
        every = F.explode(F.array(*[F.lit(g) for g in range(len(pairs))]))
        losses = {g: r["log_loss"] for g, r in BT.measure_groups(split.where("split = 'val'").withColumn(BT.GROUP, every), fits, names).items()}
        best = min(losses, key=lambda g: (round(losses[g], 4), *pairs[g]), default=None)
        final = None
        if best is not None:
            final = BT.measure_groups(split.where("split = 'test'").withColumn(BT.GROUP, F.lit(best)), {best: fits[best]}, names).get(best)
    finally:
        split.unpersist()
    if best is not None:
        metrics = {"val_log_loss": losses[best]} | ({f"test_{m}": final[m] for m in METRICS} if final else {})
        settings = {"strength": pairs[best][0], "history_days": float(pairs[best][1])}
        _register(models, model_version or new_job_id("tuned"), fits[best], dataset_version, metrics, settings, feature_set)
    rows = []
    for g, (strength, days) in enumerate(pairs):
        tested = (final["log_loss"], final["accuracy"]) if g == best and final else (None, None)
        rows.append((strength, days, fits[g].n_train, fits[g].coef, fits[g].intercept, losses.get(g), g == best, *tested))
    return labeled.sparkSession.createDataFrame(rows, TUNING_SCHEMA)


def _compare(test: DataFrame, contenders: dict) -> dict:
    """The size of ``test`` and each model's quality on it, by role, in one pass."""
    margins = []
    for role, model in contenders.items():
        values = M.imputed({n: F.col(n) for n in model["feature_names"]}, model)
        margins.append(F.struct(F.lit(role).alias("role"), M.margin_from_row(model, values).alias("z")))
    each = test.select("label", F.inline(F.array(*margins)))
    measured = each.groupBy("role").agg(F.count(F.lit(1)).alias("n"), *BT.quality(F.col("z"), F.col("label")))
    return {r["role"]: r for r in measured.collect()}


GATE_SCHEMA = (
    "role string, model_version string, n bigint, accuracy double, precision double, recall double, log_loss double, is_production boolean"
)


def retrain_if_better(
    models: ModelStore,
    labeled: DataFrame,
    manifest_path: str,
    train_end: str | datetime = TR.DEFAULT_TRAIN_END,
    val_end: str | datetime = TR.DEFAULT_VAL_END,
    model_version: str | None = None,
    dataset_version: str = "ds-default",
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Fit a challenger to the model in production, and promote it if its log loss on the test period is lower.

    One row per role, ``champion`` and ``challenger``; without a production model there is
    only the latter, and it wins. The challenger is registered either way. Data that can't
    train or test a model, and a version that is already registered, are refused before
    anything is written.
    """
    names, registry = feature_set.names, models.models()
    version = model_version or new_job_id("model")
    if not registry.where(F.col("model_version") == version).isEmpty():
        raise ValueError(f"model version {version!r} is already registered")
    before = M.production_version(models.promotions(), registry)
    split = TR.time_split(labeled, train_end, val_end).where(F.col("split").isNotNull()).persist()
    try:
        TR.check_trainable(split, needed=("test",))
        TR.train_means(split, names)
        fit = BT.fit_groups(split.where("split = 'train'").withColumn(BT.GROUP, F.lit(0)), 1, names=names)[0]
        challenger = {"feature_names": names, "mean": fit.mean, "scale": fit.scale, "coef": fit.coef, "intercept": fit.intercept}
        contenders = {"challenger": challenger} if before is None else {"champion": M.model_row(registry, before), "challenger": challenger}
        measured = _compare(split.where("split = 'test'"), contenders)
        TR.dataset_manifest(split, dataset_version, train_end, val_end, feature_set.version, names).write.parquet(manifest_path)
    finally:
        split.unpersist()
    metrics = {f"test_{m}": measured["challenger"][m] for m in METRICS}
    _register(models, version, fit, dataset_version, metrics, {"strength": 1.0}, feature_set)
    if before is None or measured["challenger"]["log_loss"] < measured["champion"]["log_loss"] - MIN_GAIN:
        models.promote_next(version)
    now = M.production_version(models.promotions(), models.models())
    versions = {"champion": before, "challenger": version}
    rows = [(role, versions[role], r["n"], *(r[m] for m in METRICS), versions[role] == now) for role, r in sorted(measured.items())]
    return models.spark.createDataFrame(rows, GATE_SCHEMA)
