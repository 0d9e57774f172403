"""Named jobs over a folder of input tables.

Every function takes a SparkSession and the folder holding the input Parquet
tables (``entity_events``, ``decision_keys``, ``outcome_labels``, ``score_requests``,
``model_registry``, ``model_promotions``, ``online_features``, ``scored_runs``) and
returns a DataFrame. Jobs that write (event store, snapshots, cache versions,
scoring runs, logs, models) do so in a fresh folder under the session's shared
checkpoint folder and return what they wrote, as read back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DAY_US, DEFAULT_FEATURE_SET, FEATURE_NAMES, PURCHASE_FEATURE_SET, FeatureSet
from chronofeat.functions.fingerprint import feature_vector_id as fingerprint
from chronofeat.functions.timeutil import all_midnights, daily_midnights, ts_lit, utc
from chronofeat.operators import backtest as BT
from chronofeat.operators import events as E
from chronofeat.operators import features as FT
from chronofeat.operators import models as M
from chronofeat.operators import monitoring as MON
from chronofeat.operators import outcomes as OUT
from chronofeat.operators import scoring as SC
from chronofeat.operators import skew as SK
from chronofeat.operators import training as TR
from chronofeat.plans import pipelines as PL
from chronofeat.plans import retraining as RT
from chronofeat.session import join_path, workspace
from chronofeat.sources import fs
from chronofeat.sources.event_store import EventStore
from chronofeat.sources.stores import FeatureSetStore, MetricsLog, ModelStore, OfflineStore, OnlineStore, PredictionStore
from chronofeat.sources.tables import load_table, table_path
from chronofeat.streaming import jobs as S

log = logging.getLogger(__name__)

DEFAULT_AS_OF = "2025-02-15 00:00:00"
DEFAULT_NOW = "2025-04-06 00:00:00"
BASELINE_RUN = "run-2025-02-01-a1f3"
CURRENT_RUN = "run-2025-03-01-9c2e"
DEFAULT_CUTOFFS = ("2025-02-01 00:00:00", "2025-02-15 00:00:00", "2025-03-01 00:00:00", "2025-03-15 00:00:00")
FIRST_MIDNIGHT = "2025-01-02 00:00:00"
NIGHTLY_AS_OF = "2025-04-01 00:00:00"
NAMES = FEATURE_NAMES


# ---------------------------------------------------------------- inputs


def _raw(spark, d):
    return load_table(spark, d, "entity_events")


def _stored(spark, d):
    """The rows the event store holds after loading the whole raw feed."""
    return E.stored_events(load_table(spark, d, "entity_events", spread=False))


def _history(spark, d, columns=("entity_id", "event_type", "occurred_at", "value")):
    """``columns`` of ``_stored``, written once, for jobs that read the events several times."""
    path = workspace(spark, "history")
    _stored(spark, d).select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def _keys(spark, d):
    return load_table(spark, d, "decision_keys")


def _registry(spark, d):
    return load_table(spark, d, "model_registry")


def _promotions(spark, d):
    return load_table(spark, d, "model_promotions")


def _online(spark, d):
    return load_table(spark, d, "online_features")


def _runs(spark, d):
    return load_table(spark, d, "scored_runs")


def _run(spark, d, job):
    return _runs(spark, d).where(F.col("materialization_job_id") == job)


def _production_row(spark, d):
    version = M.production_version(_promotions(spark, d), _registry(spark, d))
    if version is None:
        raise LookupError("no production model")
    return M.model_row(_registry(spark, d), version)


def _grid_keys(stored):
    return FT.entity_time_grid(stored, FT.default_daily_times())


# ---------------------------------------------------------------- events


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.normalize_events(_raw(spark, data_dir))


def _loaded_store(spark, data_dir, name="event-store") -> EventStore:
    store = EventStore(spark, workspace(spark, name))
    PL.ingest(store, _raw(spark, data_dir))
    return store


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into a new store and return the stored rows."""
    return _loaded_store(spark, data_dir).read()


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_store(spark, data_dir).read_quarantine()


def read_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loaded_store(spark, data_dir).read().drop("value", "event_date")


def entity_history_compaction(spark: SparkSession, data_dir: str, loads: int = 4) -> DataFrame:
    """Stream the feed into a new store in several loads, rewrite them as one, and return the stored rows.

    The feed's rows are dealt to the loads as they come, so later loads also bring better
    copies of stored events.
    """
    root = workspace(spark, "compaction")
    feed, store = join_path(root, "feed"), EventStore(spark, join_path(root, "events"))
    _raw(spark, data_dir).write.parquet(feed)
    files = sum(name.endswith(".parquet") for name in fs.list_children(spark, feed))
    S.ingest_stream(spark, feed, store, join_path(root, "_checkpoint"), max_files_per_trigger=max(1, -(-files // loads)))
    done = store.compact()
    log.info("compacted %s", done)
    return store.read()


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.dedupe_events(_raw(spark, data_dir))


def event_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.event_reject_summary(_raw(spark, data_dir))


def payload_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.payload_value(_stored(spark, data_dir))


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distinct_entities(_stored(spark, data_dir))


def entity_history_up_to(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    columns = ("event_id", "entity_id", "event_type", "occurred_at", "payload_json")
    return E.entity_history_up_to(_history(spark, data_dir, columns), as_of)


def events_in_window(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                     window_us: int = 7 * DAY_US, event_type: str | None = "click") -> DataFrame:
    return E.events_in_window(_stored(spark, data_dir), as_of, window_us, event_type)


# ---------------------------------------------------------------- features


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.point_in_time_features(_history(spark, data_dir), _keys(spark, data_dir))


def feature_set_versions(spark: SparkSession, data_dir: str, feature_set: FeatureSet = PURCHASE_FEATURE_SET) -> DataFrame:
    """Record a feature set and compute it at every decision key, next to the default set."""
    FeatureSetStore(spark, workspace(spark, "feature-sets")).record(feature_set)
    feats = FT.point_in_time_features(_history(spark, data_dir), _keys(spark, data_dir), feature_set)
    return feats.select(
        "entity_id",
        "as_of_ts",
        F.lit(feature_set.feature_set_id).alias("feature_set_id"),
        "feature_set_version",
        F.lit(feature_set.manifest_hash()).alias("definition_hash"),
        *feature_set.names,
    )


def entity_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid_keys(_stored(spark, data_dir))


def daily_feature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _history(spark, data_dir)
    return FT.point_in_time_features(stored, _grid_keys(stored), midnights=True)


def materialize_snapshot(spark: SparkSession, data_dir: str, job_id: str | None = None) -> DataFrame:
    stored = _history(spark, data_dir)
    offline = OfflineStore(spark, workspace(spark, "offline"))
    _, snap = PL.materialize_snapshot(offline, stored, _grid_keys(stored), job_id, midnights=True)
    return snap


def late_event_backfill(spark: SparkSession, data_dir: str, cutoff: str | datetime = "2025-03-16 00:00:00") -> DataFrame:
    """Snapshot the events that had arrived by ``cutoff``, load the late ones and correct the snapshot.

    Returns every row whose features the late events changed, with old and new values.
    """
    root = workspace(spark, "backfill")
    store, offline = EventStore(spark, join_path(root, "events")), OfflineStore(spark, join_path(root, "offline"))
    raw, times = _raw(spark, data_dir), daily_midnights(FIRST_MIDNIGHT, cutoff)
    in_time = F.coalesce(F.col("ingested_at") <= ts_lit(cutoff), F.lit(False))
    PL.ingest(store, raw.where(in_time))
    stored, first_loads = store.read(), store.commits()
    old_job, _ = PL.materialize_snapshot(offline, stored, FT.entity_time_grid(stored, times), midnights=all_midnights(times))
    PL.ingest(store, raw.where(~in_time))
    late = store.read_with_batch().join(first_loads, "batch_id", "left_anti")
    return PL.backfill_snapshot(offline, store.read(), late, times, old_job, PL.new_job_id("snap"), join_path(root, "corrections"))


def rolling_mean_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.rolling_mean(_history(spark, data_dir), _keys(spark, data_dir)).select(
        "entity_id", "as_of_ts", "value_mean", "n"
    )


def rolling_count_by_type(spark: SparkSession, data_dir: str, event_type: str | None = "click",
                          window_us: int = 7 * DAY_US) -> DataFrame:
    return FT.rolling_count_by_type(_history(spark, data_dir), _keys(spark, data_dir), event_type, window_us)


def click_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.recency(_history(spark, data_dir), _keys(spark, data_dir))


def rolling_count_all(spark: SparkSession, data_dir: str, window_us: int = DAY_US) -> DataFrame:
    return FT.rolling_count(_history(spark, data_dir), _keys(spark, data_dir), window_us)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_vectors(_history(spark, data_dir), _keys(spark, data_dir))


def feature_vector_id(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = _runs(spark, data_dir)
    fp = fingerprint([F.col(f"feat_{n}") for n in NAMES])
    return runs.select(
        "materialization_job_id",
        "entity_id",
        "as_of_ts",
        fp.alias("fingerprint"),
        F.coalesce(fp == F.col("feature_vector_id"), F.lit(False)).alias("matches_stored"),
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.latest_features(_history(spark, data_dir))


def refresh_online_store(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW) -> DataFrame:
    online = OnlineStore(spark, workspace(spark, "online"))
    return PL.refresh_online(online, _online(spark, data_dir), _history(spark, data_dir), utc(now))


def nightly_feature_refresh(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW,
                            job_id: str | None = None) -> DataFrame:
    """Ingest the feed, publish the refreshed online cache, then materialise the
    snapshot at 2025-04-01 for every stored entity."""
    root = workspace(spark, "nightly")
    store = EventStore(spark, join_path(root, "events"))
    PL.ingest(store, _raw(spark, data_dir))
    stored = store.read()
    online = OnlineStore(spark, join_path(root, "online"))
    PL.refresh_online(online, _online(spark, data_dir), stored, utc(now))
    offline = OfflineStore(spark, join_path(root, "offline"))
    keys = FT.entity_time_grid(stored, [NIGHTLY_AS_OF])
    _, snap = PL.materialize_snapshot(offline, stored, keys, job_id, midnights=True)
    return snap.select("entity_id", "as_of_ts", "materialization_job_id", *NAMES, "warnings")


# ---------------------------------------------------------------- serving


def lookup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.lookup_latest(_keys(spark, data_dir), _online(spark, data_dir))


def resolve_features(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW,
                     stale_seconds: float = 86400.0) -> DataFrame:
    return SC.resolve_features(_history(spark, data_dir), _keys(spark, data_dir), _online(spark, data_dir), now, stale_seconds)


def resolve_features_strict(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW,
                            stale_seconds: float = 86400.0) -> DataFrame:
    return SC.resolve_features(
        _history(spark, data_dir), _keys(spark, data_dir), _online(spark, data_dir), now, stale_seconds, strict=True
    )


def online_cache_staleness(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW,
                           stale_seconds: float = 86400.0) -> DataFrame:
    """Per cached feature-set version: rows, stale, fresh and servable rows at ``now``."""
    return SC.cache_staleness(_online(spark, data_dir), now, stale_seconds)


def production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.production_model(_promotions(spark, data_dir), _registry(spark, data_dir))


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.register_models(_registry(spark, data_dir), _promotions(spark, data_dir))


def route_models(spark: SparkSession, data_dir: str) -> DataFrame:
    prod = M.production_version(_promotions(spark, data_dir), _registry(spark, data_dir))
    routed = SC.route_models(load_table(spark, data_dir, "score_requests"), _registry(spark, data_dir), prod)
    return routed.select("request_id", "resolved_model", "model_feature_set_version", "route_status")


def apply_overrides(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW) -> DataFrame:
    req = load_table(spark, data_dir, "score_requests")
    resolved = SC.resolve_features(
        _history(spark, data_dir), req, _online(spark, data_dir), now, time_col="decision_time"
    )
    return SC.apply_overrides(resolved, NAMES).select("request_id", *NAMES, "overridden")


def batch_score(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    model = _production_row(spark, data_dir) if model_version is None else M.model_row(_registry(spark, data_dir), model_version)
    return SC.batch_score(_history(spark, data_dir), _keys(spark, data_dir), model)


def score_and_store_predictions(spark: SparkSession, data_dir: str, job_id: str | None = None,
                                model_version: str | None = None) -> DataFrame:
    stored = _history(spark, data_dir)
    model = _production_row(spark, data_dir) if model_version is None else M.model_row(_registry(spark, data_dir), model_version)
    preds = PredictionStore(spark, workspace(spark, "predictions"))
    _, run = PL.score_and_store(preds, stored, _grid_keys(stored), model, job_id, midnights=True)
    return run


def serving_path_score(spark: SparkSession, data_dir: str, model_version: str | None = None,
                       now: str | datetime = DEFAULT_NOW) -> DataFrame:
    model = _production_row(spark, data_dir) if model_version is None else M.model_row(_registry(spark, data_dir), model_version)
    return SC.serving_path_score(_history(spark, data_dir), _keys(spark, data_dir), _online(spark, data_dir), model, now)


def score_requests(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW) -> DataFrame:
    prod = M.production_version(_promotions(spark, data_dir), _registry(spark, data_dir))
    return SC.score_requests(
        _history(spark, data_dir),
        load_table(spark, data_dir, "score_requests"),
        _online(spark, data_dir),
        _registry(spark, data_dir),
        prod,
        now,
    )


# ---------------------------------------------------------------- consistency


def consistency_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.consistency_diff(_run(spark, data_dir, BASELINE_RUN), _run(spark, data_dir, CURRENT_RUN))


def consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.consistency_report(_run(spark, data_dir, BASELINE_RUN), _run(spark, data_dir, CURRENT_RUN))


def divergent_sample(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return MON.divergent_sample(consistency_diff(spark, data_dir), n)


_REPORT9 = [
    "n_matched", "n_divergent_features", "n_divergent_proba", "max_abs_feature_delta",
    "max_abs_proba_delta", "passed", "n_null_mismatch", "n_unmatched", "passed_strict",
]


def batch_serving_consistency(spark: SparkSession, data_dir: str, job_id: str = CURRENT_RUN,
                              now: str | datetime = DEFAULT_NOW) -> DataFrame:
    """Re-score a stored run's keys through the serving path and compare."""
    batch = _run(spark, data_dir, job_id)
    version_rows = batch.select("model_version").distinct().take(2)
    if len(version_rows) != 1:
        raise ValueError(f"run {job_id!r} must have exactly one model version")
    model = M.model_row(_registry(spark, data_dir), version_rows[0]["model_version"])
    keys = batch.select("entity_id", "as_of_ts").distinct()
    online = SC.serving_path_score(_history(spark, data_dir), keys, _online(spark, data_dir), model, now)
    return PL.batch_serving_report(batch, online).select(*_REPORT9)


def score_then_check_consistency(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW) -> DataFrame:
    """Store a batch run over the decision keys, re-score them through the serving
    path and report agreement."""
    stored = _history(spark, data_dir)
    keys = _keys(spark, data_dir)
    model = _production_row(spark, data_dir)
    preds = PredictionStore(spark, workspace(spark, "predictions"))
    scored = SC.batch_score(stored, keys, model).withColumn("feature_set_version", F.lit(DEFAULT_FEATURE_SET.version))
    job = PL.new_job_id("run")
    preds.write_run(scored, job, model["model_version"], DEFAULT_FEATURE_SET.version)
    batch = preds.read(job)
    online = SC.serving_path_score(stored, keys, _online(spark, data_dir), model, now)
    rep = PL.batch_serving_report(batch, online)
    return rep.select(*[c for c in _REPORT9 if c != "n_unmatched"])


# ---------------------------------------------------------------- drift


def _drift_sides(spark, d):
    return _run(spark, d, BASELINE_RUN), _run(spark, d, CURRENT_RUN)


def psi(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    ref, cur = _drift_sides(spark, data_dir)
    return MON.psi_table(ref, cur, MON.shared_feature_columns(ref, cur), buckets)


def psi_approx(spark: SparkSession, data_dir: str, buckets: int = 10, accuracy: int = 10_000) -> DataFrame:
    ref, cur = _drift_sides(spark, data_dir)
    return MON.psi_table(ref, cur, MON.shared_feature_columns(ref, cur), buckets, exact=False, accuracy=accuracy)


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _drift_sides(spark, data_dir)
    return MON.ks_table(ref, cur, MON.shared_feature_columns(ref, cur))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _drift_sides(spark, data_dir)
    return MON.feature_drift(ref, cur)


def prediction_shift(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    ref, cur = _drift_sides(spark, data_dir)
    return MON.prediction_shift(ref, cur, bins=bins)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = _drift_sides(spark, data_dir)
    return MON.drift_report(ref, cur)


# ---------------------------------------------------------------- metrics


def _labels(spark, d):
    return load_table(spark, d, "outcome_labels")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.classification_metrics(_runs(spark, data_dir), _labels(spark, data_dir))


def classification_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return MON.classification_metrics_by_day(_runs(spark, data_dir), _labels(spark, data_dir))


def metrics_log(spark: SparkSession, data_dir: str, logged_at: str | datetime = DEFAULT_NOW) -> DataFrame:
    log = MetricsLog(spark, workspace(spark, "metrics-log"))
    recs = classification_metrics(spark, data_dir).withColumnRenamed("materialization_job_id", "period")
    log.append(recs.select("period", "accuracy", "precision", "recall", "n", "n_unscored"), utc(logged_at))
    out = log.read_all()
    return out.select(
        F.col("period").cast("string"),
        F.col("accuracy").cast("double"),
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("n").cast("bigint"),
        F.col("n_unscored").cast("bigint"),
        F.col("logged_at").cast("timestamp"),
    )


def misprediction_report(spark: SparkSession, data_dir: str, top_k: int = 3) -> DataFrame:
    return MON.misprediction_report(_runs(spark, data_dir), _labels(spark, data_dir), _registry(spark, data_dir), top_k)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.feature_importance(_registry(spark, data_dir))


# ---------------------------------------------------------------- training


def _labeled(spark, d):
    """The daily grid's labelled rows; features are computed for these alone, as the join drops all others."""
    stored, labels = _history(spark, d), _labels(spark, d)
    keys = FT.entity_time_grid(stored, FT.default_daily_times(), among=labels)
    return TR.attach_labels(FT.point_in_time_features(stored, keys, midnights=True), labels)


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labeled(spark, data_dir).select("entity_id", "as_of_ts", *NAMES, "warnings", "label")


def time_split(spark: SparkSession, data_dir: str, train_end=TR.DEFAULT_TRAIN_END, val_end=TR.DEFAULT_VAL_END) -> DataFrame:
    return TR.time_split(_labeled(spark, data_dir), train_end, val_end).select("entity_id", "as_of_ts", "label", "split")


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.split_label_balance(TR.time_split(_labeled(spark, data_dir)))


def dataset_manifest(spark: SparkSession, data_dir: str, dataset_version: str = "ds-default") -> DataFrame:
    """Manifest of the labelled dataset built on a freshly materialised snapshot."""
    stored = _history(spark, data_dir)
    offline = OfflineStore(spark, workspace(spark, "offline"))
    _, snap = PL.materialize_snapshot(offline, stored, _grid_keys(stored), midnights=True)
    split = TR.time_split(TR.attach_labels(snap, _labels(spark, data_dir)))
    return TR.dataset_manifest(split, dataset_version)


def _split_rows(spark, d):
    return TR.time_split(_labeled(spark, d)).where(F.col("split").isNotNull())


def _written_split_rows(spark, d):
    """``_split_rows`` written once, for jobs that read them for statistics first and then for their result."""
    path = workspace(spark, "split-rows")
    _split_rows(spark, d).write.parquet(path)
    return spark.read.parquet(path)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.impute_mean(_written_split_rows(spark, data_dir)).select("entity_id", "as_of_ts", "split", "label", *NAMES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    imp = TR.impute_mean(_written_split_rows(spark, data_dir))
    return TR.standardize(imp).select("entity_id", "as_of_ts", "split", "label", *NAMES)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split_rows(spark, data_dir).persist()
    try:
        n_train = TR.check_trainable(split, needed=())
        imp = TR.impute_mean(split)
        means, scales = TR.scaling(imp)
        train = TR.standardize(imp, means, scales).where(F.col("split") == "train").select(*NAMES, "label").persist()
        try:
            coef, intercept = TR.fit_logistic(train, NAMES, n_train)
        finally:
            train.unpersist()
    finally:
        split.unpersist()
    return spark.createDataFrame(
        [(coef, intercept, means, scales, n_train)],
        "coef array<double>, intercept double, mean array<double>, scale array<double>, n_train bigint",
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str, cutoffs: Sequence[str | datetime] = DEFAULT_CUTOFFS) -> DataFrame:
    """Retrain at successive cutoffs and measure each model on the period that follows it."""
    labeled = _labeled(spark, data_dir).select("as_of_ts", "label", *NAMES).persist()
    try:
        return BT.walk_forward(labeled, cutoffs)
    finally:
        labeled.unpersist()


def outcome_training_set(spark: SparkSession, data_dir: str, outcome_type: str = "purchase", horizon: timedelta = timedelta(days=7),
                         observed_until: str | datetime = NIGHTLY_AS_OF) -> DataFrame:
    """Daily features labelled by whether a purchase follows, split by time without overlap."""
    return OUT.outcome_training_set(_history(spark, data_dir), FT.default_daily_times(), outcome_type, horizon, observed_until)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and feature, how many values serving could not have known because events arrived late."""
    events = _history(spark, data_dir, ("entity_id", "event_type", "occurred_at", "ingested_at", "value"))
    return SK.training_serving_skew(events, FT.default_daily_times())


def tune_model(spark: SparkSession, data_dir: str, strengths: Sequence[float] = (0.01, 1.0, 100.0), history_days: Sequence[int] = (14, 28, 60)) -> DataFrame:
    """Compare regularisation strengths and lengths of training history, and register the best model."""
    return RT.tune_model(ModelStore(spark, workspace(spark, "tuning")), _labeled(spark, data_dir), strengths, history_days)


def gated_retraining(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    """Retrain beside the model in production, and promote the new one only if it is better."""
    root = workspace(spark, "gated-retraining")
    models = ModelStore(spark, join_path(root, "models"))
    models.adopt(_registry(spark, data_dir), _promotions(spark, data_dir))
    return RT.retrain_if_better(models, _labeled(spark, data_dir), join_path(root, "manifest"), model_version=model_version)


_MODEL_COLUMNS = [
    "model_version", "feature_set_id", "feature_set_version", "training_dataset_version", "feature_names",
    "mean", "scale", "coef", "intercept", "metrics", "feature_importance",
]


def train_model(spark: SparkSession, data_dir: str, model_version: str | None = None,
                dataset_version: str = "ds-default") -> DataFrame:
    root = workspace(spark, "training")
    trained = PL.train_model(
        spark,
        _labeled(spark, data_dir),
        model_version=model_version,
        dataset_version=dataset_version,
        model_store=ModelStore(spark, join_path(root, "models")),
        manifest_out=join_path(root, "manifest"),
        metrics_log=MetricsLog(spark, join_path(root, "metrics")),
    )
    return trained.row.select(*_MODEL_COLUMNS)


def _train_from_events(spark, data_dir, root, model_version) -> tuple[PL.TrainedModel, DataFrame, OfflineStore, ModelStore]:
    """Store events, a snapshot and a promoted model under ``root``."""
    store = EventStore(spark, join_path(root, "events"))
    PL.ingest(store, _raw(spark, data_dir))
    stored = store.read()
    offline = OfflineStore(spark, join_path(root, "offline"))
    job, snap = PL.materialize_snapshot(offline, stored, _grid_keys(stored), midnights=True)
    labeled = TR.attach_labels(snap, _labels(spark, data_dir))
    models = ModelStore(spark, join_path(root, "models"))
    trained = PL.train_model(
        spark,
        labeled,
        model_version=model_version,
        dataset_version=job,
        model_store=models,
        manifest_out=join_path(root, "manifest"),
        metrics_log=MetricsLog(spark, join_path(root, "metrics")),
    )
    return trained, stored, offline, models


def train_from_events(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    """Ingest, materialise the daily snapshot, label, split, fit, evaluate, register."""
    trained, *_ = _train_from_events(spark, data_dir, workspace(spark, "train-from-events"), model_version)
    return trained.row.select("model_version", "feature_names", "mean", "scale", "coef", "intercept", "metrics")


def train_then_score_snapshot(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    """Train and promote a model from raw events, then score the latest stored snapshot's keys with the promoted model."""
    root = workspace(spark, "train-then-score")
    _, stored, offline, models = _train_from_events(spark, data_dir, root, model_version)
    registry = models.models()
    model = M.model_row(registry, M.production_version(models.promotions(), registry))
    keys = offline.read(None).select("entity_id", "as_of_ts")
    _, run = PL.score_and_store(PredictionStore(spark, join_path(root, "predictions")), stored, keys, model, midnights=True)
    return run


def evaluate_model(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    model = _production_row(spark, data_dir) if model_version is None else M.model_row(_registry(spark, data_dir), model_version)
    return TR.evaluate_model(_split_rows(spark, data_dir), model)



# ---------------------------------------------------------------- streams


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a new store (checkpointed) and return the final store."""
    root = workspace(spark, "stream-ingest")
    store = EventStore(spark, join_path(root, "events"))
    S.ingest_stream(spark, table_path(data_dir, "entity_events"), store, join_path(root, "_checkpoint"))
    return store.read()


def stream_refresh_online(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW) -> DataFrame:
    """Stream the feed into a store and keep the online cache current; returns the
    final cache."""
    root = workspace(spark, "stream-online")
    store = EventStore(spark, join_path(root, "events"))
    online = OnlineStore(spark, join_path(root, "online"))
    S.refresh_online_stream(
        spark, table_path(data_dir, "entity_events"), store, online, _online(spark, data_dir), utc(now),
        join_path(root, "_checkpoint"),
    )
    return online.read()


def stream_score_requests(spark: SparkSession, data_dir: str, now: str | datetime = DEFAULT_NOW) -> DataFrame:
    """Stream the request table through the request scorer; returns all answers."""
    root = workspace(spark, "stream-requests")
    store = EventStore(spark, join_path(root, "events"))
    PL.ingest(store, _raw(spark, data_dir))
    prod = M.production_version(_promotions(spark, data_dir), _registry(spark, data_dir))
    out = join_path(root, "answers")
    S.score_requests_stream(
        spark, table_path(data_dir, "score_requests"), store.read(), _online(spark, data_dir),
        _registry(spark, data_dir), prod, utc(now), out, join_path(root, "_checkpoint"),
    )
    return S.read_answers(spark, out)
