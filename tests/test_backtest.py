"""Models fitted in shared passes, against single fits and hand-worked measures."""

import math
import random

import pytest
from helpers import days, ts
from pyspark.sql import functions as F

from chronofeat.functions.featureset import FEATURE_NAMES
from chronofeat.operators import backtest as BT
from chronofeat.operators import training as TR

START = ts("2025-02-01 00:00:00")
CUTOFFS = [START, START + days(10), START + days(20), START + days(60)]


@pytest.fixture(scope="module")
def labeled(spark):
    """Labelled rows made up for the test: one class before the first cutoff, then both; some values missing."""
    rng, rows = random.Random(2), [("early", START - days(i + 1), 1.0, 2.0, 3.0, 4.0, 0) for i in range(5)]
    for i in range(300):
        x = [rng.gauss(5, 3) if rng.random() < 0.8 else None for _ in range(3)]
        label = int(rng.random() < 1 / (1 + math.exp(3 - (x[0] or 5) / 2)))
        rows.append((f"e{i}", START + days(i % 30), *x, 7.0, label))
    return spark.createDataFrame(rows, ", ".join(["entity_id string, as_of_ts timestamp", *(f"{n} double" for n in FEATURE_NAMES), "label int"])).persist()


def test_walk_forward_trains_on_the_past_and_measures_the_next_period(spark, labeled):
    got = BT.walk_forward(labeled, CUTOFFS).collect()
    assert [(r.n_train, r.n_test) for r in got] == [(5, 100), (105, 100), (205, 100), (305, 0)]
    assert all(got[0][c] is None for c in ("coef", "intercept", "accuracy", "log_loss"))
    assert got[3].coef is not None and got[3].accuracy is None
    for r, end in zip(got[1:3], CUTOFFS[2:]):
        split = TR.time_split(labeled, r.cutoff, end)
        means = TR.train_means(split)
        imputed = TR.impute_mean(split, means)
        mean, scale = TR.scaling(imputed)
        coef, intercept = TR.fit_logistic(TR.standardize(imputed, mean, scale).where("split = 'train'"))
        assert r.coef == pytest.approx(coef, abs=1e-8) and r.intercept == pytest.approx(intercept, abs=1e-8)
        hits, loss = [], 0.0
        for row in imputed.where("split = 'val'").collect():
            z = intercept + sum(c * (row[n] - m) / s for n, c, m, s in zip(FEATURE_NAMES, coef, mean, scale))
            p = 1 / (1 + math.exp(-z))
            hits.append((z > 0, row.label == 1))
            loss -= math.log(p if row.label else 1 - p)
        both = sum(p and a for p, a in hits)
        assert r.accuracy == pytest.approx(sum(p == a for p, a in hits) / len(hits))
        assert r.precision == pytest.approx(both / max(1, sum(p for p, _ in hits)))
        assert r.recall == pytest.approx(both / sum(a for _, a in hits)) and r.log_loss == pytest.approx(loss / len(hits))


def test_later_rows_never_affect_a_model(labeled):
    short = BT.walk_forward(labeled.where(F.col("as_of_ts") < CUTOFFS[2]), CUTOFFS[:2]).collect()
    assert short[1].coef == pytest.approx(BT.walk_forward(labeled, CUTOFFS).collect()[1].coef, abs=1e-9)


def test_stronger_penalty_shrinks_coefficients(labeled):
    rows = labeled.withColumn(BT.GROUP, F.explode(F.array(F.lit(0), F.lit(1))))
    fits = BT.fit_groups(rows, 2, strengths=[1.0, 0.001])
    assert abs(fits[1].coef[0]) < 0.3 * abs(fits[0].coef[0])


def test_log_loss_is_finite_for_extreme_margins(spark):
    rows = spark.createDataFrame([(z, y) for z in (-1e6, 0.0, 1e6) for y in (0, 1)], "z double, y int")
    assert [r[0] for r in rows.select(BT.log_loss(F.col("z"), F.col("y"))).collect()] == pytest.approx([0, 1e6, math.log(2), math.log(2), 1e6, 0])
