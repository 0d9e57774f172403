"""Choosing settings and promoting models, on labelled rows made up for the test."""

import math
import random

import pytest
from helpers import days, ts

from chronofeat.functions.featureset import FEATURE_NAMES
from chronofeat.operators import models as M
from chronofeat.operators import training as TR
from chronofeat.plans import retraining as RT
from chronofeat.sources.stores import ModelStore

TRAIN_END, VAL_END = ts(TR.DEFAULT_TRAIN_END), ts(TR.DEFAULT_VAL_END)
SCHEMA = ", ".join(["entity_id string, as_of_ts timestamp", *(f"{n} double" for n in FEATURE_NAMES), "label int"])


def rows(spark, n=400, slope=1.0, first=-40):
    rng, out = random.Random(3), []
    for i in range(n):
        x = [rng.gauss(0, 2) if rng.random() < 0.9 else None for _ in range(4)]
        label = int(rng.random() < 1 / (1 + math.exp(-slope * (x[0] or 0.0))))
        out.append((f"e{i}", TRAIN_END + days(first + i % (30 - first)), *x, label))
    return spark.createDataFrame(out, SCHEMA)


def single_fit(labeled):
    split = TR.time_split(labeled)
    means = TR.train_means(split)
    imputed = TR.impute_mean(split, means)
    mean, scale = TR.scaling(imputed)
    coef, intercept = TR.fit_logistic(TR.standardize(imputed, mean, scale).where("split = 'train'"))
    return {"feature_names": FEATURE_NAMES, "mean": mean, "scale": scale, "coef": coef, "intercept": intercept}


def plain_loss(labeled, model, start, end=None):
    losses = []
    for r in labeled.withColumn("t", labeled.as_of_ts.cast("double")).collect():
        if r.t >= start.timestamp() and (end is None or r.t < end.timestamp()):
            xs = [0.0 if r[n] is None else (r[n] - m) / s for n, m, s in zip(FEATURE_NAMES, model["mean"], model["scale"])]
            p = 1 / (1 + math.exp(-model["intercept"] - sum(c * x for c, x in zip(model["coef"], xs))))
            losses.append(-math.log(p if r.label else 1 - p))
    return sum(losses) / len(losses)


def test_tuning_registers_the_pair_with_the_lowest_loss(spark, tmp_path):
    labeled, models = rows(spark), ModelStore(spark, str(tmp_path))
    got = {(r.strength, r.history_days): r for r in RT.tune_model(models, labeled, [1.0, 0.0001], [10, 60], model_version="best").collect()}
    assert len(got) == 4
    model = single_fit(labeled)
    assert got[1.0, 60].coef == pytest.approx(model["coef"], abs=1e-8)
    assert got[1.0, 60].val_log_loss == pytest.approx(plain_loss(labeled, model, TRAIN_END, VAL_END))
    assert got[1.0, 10].n_train < got[1.0, 60].n_train
    best = min(got, key=lambda k: (round(got[k].val_log_loss, 4), *k))
    assert [k for k, r in got.items() if r.chosen] == [best] == [k for k, r in got.items() if r.test_log_loss is not None]
    stored = models.models().collect()
    assert [(r.model_version, r.settings) for r in stored] == [("best", {"strength": best[0], "history_days": float(best[1])})]
    assert stored[0].metrics["test_log_loss"] == got[best].test_log_loss


def test_tuning_without_usable_history_chooses_nothing(spark, tmp_path):
    labeled, models = rows(spark, first=0), ModelStore(spark, str(tmp_path))
    got = RT.tune_model(models, labeled, [1.0], [14]).collect()
    assert [(r.n_train, r.coef, r.val_log_loss, r.chosen) for r in got] == [(0, None, None, False)]
    assert models.models().isEmpty()


def test_only_a_better_model_is_promoted(spark, tmp_path):
    labeled, models = rows(spark), ModelStore(spark, str(tmp_path / "models"))
    production = lambda: M.production_version(models.promotions(), models.models())
    run = lambda data, name: {r.role: r for r in RT.retrain_if_better(models, data, str(tmp_path / name), model_version=name).collect()}

    first = run(rows(spark, slope=-1.0), "wrong")
    assert set(first) == {"challenger"} and first["challenger"].is_production
    second = run(labeled, "right")
    assert second["challenger"].is_production and not second["champion"].is_production and production() == "right"
    assert second["challenger"].log_loss == pytest.approx(plain_loss(labeled, single_fit(labeled), VAL_END))
    again = run(labeled, "same")
    assert again["champion"].is_production and again["champion"].log_loss == pytest.approx(again["challenger"].log_loss)
    assert production() == "right" and models.models().count() == 3


def test_unusable_data_changes_nothing(spark, tmp_path):
    labeled, models = rows(spark), ModelStore(spark, str(tmp_path / "models"))
    for i, bad in enumerate([labeled.where(labeled.as_of_ts < VAL_END), labeled.where("label = 1")]):
        with pytest.raises(TR.TrainingDataError):
            RT.retrain_if_better(models, bad, str(tmp_path / f"manifest{i}"))
    assert models.models().isEmpty() and models.promotions().isEmpty() and not list(tmp_path.glob("manifest*"))
