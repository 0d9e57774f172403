import numpy as np
import pytest
from helpers import ts

from chronofeat.functions.featureset import FEATURE_NAMES
from chronofeat.operators import training as TR


def _newton(X, y, iters=50):
    """Minimise sum(log loss) + 0.5 * ||w||^2 with a free intercept (brute force)."""
    Xb = np.hstack([np.ones((len(X), 1)), X])
    beta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        g = Xb.T @ (p - y) + reg @ beta
        H = (Xb * (p * (1 - p))[:, None]).T @ Xb + reg
        beta -= np.linalg.solve(H, g)
    return beta[1:], beta[0]


def test_fit_matches_newton_solve(spark, sf001):
    from chronofeat.plans import jobs

    fit = jobs.fit_logistic(spark, sf001).collect()[0]
    std = jobs.standardize(spark, sf001).where("split = 'train'").toPandas()
    X = std[FEATURE_NAMES].to_numpy(float)
    y = std["label"].to_numpy(float)
    coef, intercept = _newton(X, y)
    assert fit["n_train"] == len(std)
    assert np.allclose(fit["coef"], coef, atol=1e-6)
    assert fit["intercept"] == pytest.approx(intercept, abs=1e-6)


def test_standardize_uses_population_deviation(spark, sf001):
    from chronofeat.plans import jobs

    imp = jobs.impute_mean(spark, sf001).toPandas()
    train = imp[imp.split == "train"]
    means = train[FEATURE_NAMES].mean().to_numpy()
    stds = train[FEATURE_NAMES].std(ddof=0).to_numpy()
    std = jobs.standardize(spark, sf001).toPandas().sort_values(["entity_id", "as_of_ts", "label"]).reset_index(drop=True)
    imp = imp.sort_values(["entity_id", "as_of_ts", "label"]).reset_index(drop=True)
    expected = (imp[FEATURE_NAMES].to_numpy() - means) / np.where(stds == 0, 1.0, stds)
    assert np.allclose(std[FEATURE_NAMES].to_numpy(), expected, atol=1e-9)
    assert not imp[FEATURE_NAMES].isna().any().any()


def test_split_bounds(spark):
    df = spark.createDataFrame(
        [(ts("2025-02-28 23:59:59"),), (ts("2025-03-01 00:00:00"),), (ts("2025-03-16 00:00:00"),), (None,)],
        "as_of_ts timestamp",
    )
    got = [r["split"] for r in TR.time_split(df).collect()]
    assert got == ["train", "val", "test", None]
    with pytest.raises(ValueError):
        TR.time_split(df, "2025-03-20", "2025-03-01")


def test_single_class_is_refused(spark):
    df = spark.createDataFrame([("train", 0), ("train", 0), ("val", 1), ("test", 0)], "split string, label int")
    with pytest.raises(TR.TrainingDataError):
        TR.check_trainable(df)


def test_snapshot_is_scored_with_the_model_just_trained(spark, sf0001):
    from chronofeat.plans import jobs

    run = jobs.train_then_score_snapshot(spark, sf0001, model_version="fresh").toPandas()
    model = jobs.train_from_events(spark, sf0001).collect()[0]
    assert set(run.model_version) == {"fresh"} and run.materialization_job_id.nunique() == 1
    assert len(run) == len(run.drop_duplicates(["entity_id", "as_of_ts"])) == jobs.entity_time_grid(spark, sf0001).count()
    X = run[[f"feat_{n}" for n in FEATURE_NAMES]].to_numpy(float)
    z = model["intercept"] + ((X - model["mean"]) / model["scale"]) @ np.array(model["coef"])
    known = ~np.isnan(X).any(axis=1)
    assert 0 < known.sum() < len(run)
    assert np.allclose(run.proba_pos[known], 1 / (1 + np.exp(-z[known])), atol=1e-6)
    assert (run.prediction[~known] == -1).all() and run.proba_pos[~known].isna().all()


def test_standardize_reads_the_events_once(spark, sf0001):
    from chronofeat.plans import jobs

    for job in (jobs.impute_mean, jobs.standardize):
        assert not any("entity_events" in f for f in job(spark, sf0001).inputFiles())
