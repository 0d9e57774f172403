"""End-to-end jobs composed from the operators and stores.

Each job takes DataFrames, store handles and explicit parameters (clocks and ids
are arguments, never read implicitly), so it can run as a scheduled batch job or
inside a streaming ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, FeatureSet
from chronofeat.functions.timeutil import utc
from chronofeat.operators import backfill as BF
from chronofeat.operators import features as FT
from chronofeat.operators import models as M
from chronofeat.operators import monitoring as MON
from chronofeat.operators import scoring as SC
from chronofeat.operators import training as TR
from chronofeat.sources.event_store import EventStore
from chronofeat.sources.stores import (
    MetricsLog,
    ModelStore,
    OfflineStore,
    OnlineStore,
    PredictionStore,
    new_job_id,
    upsert_latest,
)


def ingest(store: EventStore, raw: DataFrame, policy: str = "keep_stored") -> int:
    """Validate, quarantine and append a raw event batch; returns total stored rows."""
    return store.append(raw, policy=policy)


def materialize_snapshot(
    offline: OfflineStore,
    stored: DataFrame,
    keys: DataFrame,
    job_id: str | None = None,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    created_at: datetime | None = None,
    midnights: bool = False,
) -> tuple[str, DataFrame]:
    """Compute features for ``keys``, write them under ``job_id`` (an existing id is
    refused) and return the snapshot as read back. Set ``midnights`` for a daily grid."""
    job = job_id or new_job_id("snap")
    rows = FT.point_in_time_features(stored, keys, feature_set, midnights=midnights)
    offline.write_snapshot(rows.select(*_snapshot_columns(feature_set)), job, feature_set, created_at)
    return job, read_snapshot(offline, job, feature_set)


def _snapshot_columns(feature_set: FeatureSet) -> list[str]:
    return ["entity_id", "as_of_ts", "feature_set_version", *feature_set.names, "warnings"]


def backfill_snapshot(
    offline: OfflineStore,
    stored: DataFrame,
    late: DataFrame,
    times: Sequence[datetime],
    old_job: str,
    new_job: str,
    corrections_path: str,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Correct snapshot ``old_job`` for the events in ``late``, which ``stored`` holds by now.

    The rows that the late events reach are computed again and kept at
    ``corrections_path``, each with its old and new values. The new snapshot is the old one
    with these rows in place of theirs; the old one stays as it is. Returns the rows whose
    features differ.
    """
    old = read_snapshot(offline, old_job, feature_set)
    BF.corrections(stored, late, old, times, feature_set).write.parquet(corrections_path)
    corrected = stored.sparkSession.read.parquet(corrections_path)
    columns = _snapshot_columns(feature_set)
    kept = old.join(corrected.select("entity_id", "as_of_ts"), ["entity_id", "as_of_ts"], "left_anti")
    offline.write_snapshot(kept.select(*columns).unionByName(corrected.select(*columns)), new_job, feature_set)
    return BF.changed_rows(corrected, feature_set)


def read_snapshot(offline: OfflineStore, job_id: str | None, feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    df = offline.read(job_id)
    return df.select(
        "entity_id",
        "as_of_ts",
        "feature_set_version",
        "materialization_job_id",
        *feature_set.names,
        "warnings",
    )


def refresh_online(online: OnlineStore, current: DataFrame, stored: DataFrame, now: datetime,
                   feature_set: FeatureSet = DEFAULT_FEATURE_SET) -> DataFrame:
    """Upsert every entity's latest features over ``current`` and publish a new version."""
    latest = FT.latest_features(stored, feature_set)
    table = upsert_latest(current, latest, utc(now), feature_set.names, feature_set.version)
    online.publish(table)
    return online.read()


def score_and_store(
    predictions: PredictionStore,
    stored: DataFrame,
    keys: DataFrame,
    model,
    job_id: str | None = None,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    midnights: bool = False,
) -> tuple[str, DataFrame]:
    """Batch-score ``keys`` and store the run under ``job_id``; returns it as read back."""
    job = job_id or new_job_id("run")
    scored = SC.batch_score(stored, keys, model, feature_set, midnights=midnights).withColumn(
        "feature_set_version", F.lit(feature_set.version)
    )
    predictions.write_run(scored, job, model["model_version"], feature_set.version)
    back = predictions.read(job)
    return job, back.select(
        "materialization_job_id",
        "entity_id",
        "as_of_ts",
        "model_version",
        "feature_set_version",
        "prediction",
        "proba_neg",
        "proba_pos",
        "feature_vector_id",
        *[f"feat_{n}" for n in feature_set.names],
    )


@dataclass
class TrainedModel:
    row: DataFrame
    model_version: str
    mean: list[float]
    scale: list[float]
    coef: list[float]
    intercept: float
    metrics: dict[str, float]
    importance: dict[str, float]


def train_model(
    spark: SparkSession,
    labeled: DataFrame,
    train_end=TR.DEFAULT_TRAIN_END,
    val_end=TR.DEFAULT_VAL_END,
    model_version: str | None = None,
    dataset_version: str = "ds-default",
    model_store: ModelStore | None = None,
    manifest_out: str | None = None,
    metrics_log: MetricsLog | None = None,
    promote: bool = True,
    trained_at: datetime | None = None,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
) -> TrainedModel:
    """Split by time, fit on train, evaluate on val and test, record lineage.

    Checks run first (both classes, no empty split, no all-missing feature). The
    train split is cached for the iterative fit; only statistics and coefficients
    reach the driver.
    """
    names = feature_set.names
    split = TR.time_split(labeled, train_end, val_end).where(F.col("split").isNotNull())
    # The labelled rows feed the checks, statistics, fit, evaluation and manifest;
    # keep them (memory, then disk) rather than recomputing the features each time.
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _train_on_split(spark, split, train_end, val_end, model_version, dataset_version, model_store,
                               manifest_out, metrics_log, promote, trained_at, feature_set)
    finally:
        split.unpersist()


def _train_on_split(spark, split, train_end, val_end, model_version, dataset_version, model_store, manifest_out,
                    metrics_log, promote, trained_at, feature_set) -> TrainedModel:
    names = feature_set.names
    n_train = TR.check_trainable(split)
    means = TR.train_means(split, names)
    imputed = TR.impute_mean(split, means, names)
    smean, scale = TR.scaling(imputed, names)
    std = TR.standardize(imputed, smean, scale, names)
    train = std.where(F.col("split") == "train").select(*names, "label").persist()
    try:
        coef, intercept = TR.fit_logistic(train, names, n_train)
    finally:
        train.unpersist()
    version = model_version or f"m-{new_job_id('model').split('-', 1)[1][:12]}"
    model = {
        "model_version": version,
        "feature_names": names,
        "mean": smean,
        "scale": scale,
        "coef": coef,
        "intercept": intercept,
    }
    ev = TR.evaluate_model(split.where(F.col("split").isin("val", "test")), model, names).collect()
    metrics: dict[str, float] = {}
    for r in ev:
        for m in ("accuracy", "precision", "recall"):
            metrics[f"{r['split']}_{m}"] = float(r[m])
    for s in ("val", "test"):
        for m in ("accuracy", "precision", "recall"):
            metrics.setdefault(f"{s}_{m}", 0.0)
    total = sum(abs(c) for c in coef) + M.IMPORTANCE_EPS
    importance = {n: abs(c) / total for n, c in zip(names, coef)}
    when = trained_at or datetime.now(timezone.utc)
    row = spark.createDataFrame(
        [
            (
                version,
                feature_set.feature_set_id,
                feature_set.version,
                dataset_version,
                list(names),
                smean,
                scale,
                coef,
                intercept,
                when,
                metrics,
                importance,
            )
        ],
        "model_version string, feature_set_id string, feature_set_version string, training_dataset_version string, "
        "feature_names array<string>, mean array<double>, scale array<double>, coef array<double>, intercept double, "
        "trained_at timestamp, metrics map<string,double>, feature_importance map<string,double>",
    )
    if manifest_out is not None:
        TR.dataset_manifest(split, dataset_version, train_end, val_end, feature_set.version, names).write.mode(
            "errorifexists"
        ).parquet(manifest_out)
    if model_store is not None:
        model_store.register(row)
        if promote:
            model_store.promote(version, when)
    if metrics_log is not None:
        recs = spark.createDataFrame(
            [(s, metrics[f"{s}_accuracy"], metrics[f"{s}_precision"], metrics[f"{s}_recall"], version) for s in ("val", "test")],
            "period string, accuracy double, precision double, recall double, model_version string",
        )
        metrics_log.append(recs, when)
    return TrainedModel(row, version, smean, scale, coef, intercept, metrics, importance)


def batch_serving_report(batch_run: DataFrame, online_scores: DataFrame, feature_set: FeatureSet = DEFAULT_FEATURE_SET,
                         eps_feat: float = 1e-6, eps_prob: float = 1e-4) -> DataFrame:
    """Consistency verdict of a stored batch run (left) against serving-path scores."""
    cols = [f"feat_{n}" for n in feature_set.names]
    return MON.consistency_report(batch_run, online_scores, cols, "proba_pos", "proba_pos_online", eps_feat, eps_prob)
