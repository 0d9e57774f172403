"""Fit several logistic models in shared passes, and measure models over successive periods.

Every model is a group: its training rows carry the group's number, and a row may belong
to several groups. One pass over the rows gives the statistics of all groups, and each
Newton step of all fits is one more, so twenty models cost as many passes as one. Only
one small row per group reaches the driver in each pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.featureset import FEATURE_NAMES
from chronofeat.functions.timeutil import ts_lit, utc
from chronofeat.operators.models import probability
from chronofeat.operators.training import TrainingDataError

GROUP = "_group"


@dataclass
class GroupFit:
    """A group's model. ``weights`` are the intercept and the coefficients; None if its rows can't train one."""

    n_train: int = 0
    mean: list[float] = field(default_factory=list)
    scale: list[float] = field(default_factory=list)
    weights: np.ndarray | None = None

    @property
    def intercept(self) -> float | None:
        return None if self.weights is None else float(self.weights[0])

    @property
    def coef(self) -> list[float] | None:
        return None if self.weights is None else [float(w) for w in self.weights[1:]]


def _with_models(rows: DataFrame, fits: Mapping[int, GroupFit], names: Sequence[str]) -> DataFrame:
    """``rows`` of groups that have a model, with ``_x0, _x1 ..`` (1 and the standardised features) and the margin ``_z``.

    Missing features count as the group's training mean. The models are one row per group.
    """
    usable = [(g, f) for g, f in fits.items() if f.weights is not None]
    columns = [f"_{kind}{i}" for kind in ("m", "s") for i in range(len(names))] + [f"_b{i}" for i in range(len(names) + 1)]
    models = rows.sparkSession.createDataFrame(
        [(g, *f.mean, *f.scale, *(float(w) for w in f.weights)) for g, f in usable], ", ".join([f"{GROUP} int", *(f"{c} double" for c in columns)])
    )
    xs = [F.lit(1.0)] + [F.coalesce((F.col(n) - F.col(f"_m{i}")) / F.col(f"_s{i}"), F.lit(0.0)) for i, n in enumerate(names)]
    ready = rows.join(F.broadcast(models), GROUP).withColumns({f"_x{i}": x for i, x in enumerate(xs)})
    z: Column = F.lit(0.0)
    for i in range(len(xs)):
        z = z + F.col(f"_b{i}") * F.col(f"_x{i}")
    return ready.withColumn("_z", z)


def _statistics(rows: DataFrame, names: Sequence[str], n_groups: int) -> dict[int, GroupFit]:
    """Each group's size, means and deviations, the latter over rows with missing values at the mean."""
    stats = rows.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("positive"),
        *[f(n).alias(f"{kind}_{n}") for n in names for kind, f in (("mean", F.avg), ("var", F.var_pop), ("count", F.count))],
    )
    fits = {g: GroupFit() for g in range(n_groups)}
    for r in stats.collect():
        fit = fits[r[GROUP]]
        fit.n_train = r.n
        if 0 < r.positive < r.n and all(r[f"count_{n}"] for n in names):
            deviations = [(r[f"var_{n}"] * r[f"count_{n}"] / r.n) ** 0.5 for n in names]
            fit.mean, fit.scale = [float(r[f"mean_{n}"]) for n in names], [d or 1.0 for d in deviations]
            fit.weights = np.zeros(len(names) + 1)
    return fits


def fit_groups(rows: DataFrame, n_groups: int, strengths: Sequence[float] | None = None, names: Sequence[str] = FEATURE_NAMES,
               max_iter: int = 100, tol: float = 1e-10) -> dict[int, GroupFit]:
    """A logistic model for each of the groups 0 .. n_groups - 1 of training rows.

    ``rows`` has the column ``_group``, ``label`` and the features, and should be cheap to
    read again. Each model is imputed and standardised by its own rows and minimises
    sum(log loss) + ||coef||^2 / (2 strength), strength 1 by default, by Newton's method.
    A group without rows, with one class only, or with a feature that has no value gets
    no model.
    """
    fits = _statistics(rows, names, n_groups)
    k = len(names) + 1
    penalty = {g: np.diag([0.0] + [1.0 / (strengths[g] if strengths else 1.0)] * (k - 1)) for g in fits}
    active = {g for g, f in fits.items() if f.weights is not None}
    p = probability(F.col("_z"))
    sums = [F.sum((p - F.col("label")) * F.col(f"_x{i}")).alias(f"g{i}") for i in range(k)]
    sums += [F.sum(p * (1 - p) * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
    for _ in range(max_iter):
        if not active:
            return fits
        for r in _with_models(rows, {g: fits[g] for g in active}, names).groupBy(GROUP).agg(*sums).collect():
            fit, reg = fits[r[GROUP]], penalty[r[GROUP]]
            gradient = np.array([r[f"g{i}"] for i in range(k)]) + reg @ fit.weights
            hessian = np.array([[r[f"h{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)]) + reg
            step = np.linalg.solve(hessian, gradient)
            fit.weights = fit.weights - step
            if np.abs(step).max() <= tol * max(1.0, np.abs(fit.weights).max()):
                active.remove(r[GROUP])
    raise TrainingDataError(f"the fits of groups {sorted(active)} did not converge in {max_iter} steps")


def log_loss(z: Column, label: Column) -> Column:
    """-ln of the probability that a margin gives to the label, finite for any margin."""
    against = F.when(label == 1, -z).otherwise(z)
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def quality(z: Column, label: Column) -> list[Column]:
    """Aggregates ``accuracy, precision, recall, log_loss`` of margins; class 1 is a positive margin.

    Precision and recall are 0 when nothing counts for them.
    """
    predicted, actual = z > 0, label == 1
    hits = F.count_if(predicted & actual)
    return [
        F.avg((predicted == actual).cast("double")).alias("accuracy"),
        F.coalesce(F.try_divide(hits, F.count_if(predicted)), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(hits, F.count_if(actual)), F.lit(0.0)).alias("recall"),
        F.avg(log_loss(z, label)).alias("log_loss"),
    ]


def measure_groups(rows: DataFrame, fits: Mapping[int, GroupFit], names: Sequence[str] = FEATURE_NAMES) -> dict:
    """The ``quality`` of each group's model over the group's rows, for groups that have both."""
    scored = _with_models(rows, fits, names).groupBy(GROUP).agg(*quality(F.col("_z"), F.col("label")))
    return {r[GROUP]: r for r in scored.collect()}


BACKTEST_SCHEMA = (
    "cutoff timestamp, n_train bigint, n_test bigint, coef array<double>, intercept double, "
    "accuracy double, precision double, recall double, log_loss double"
)


def walk_forward(labeled: DataFrame, cutoffs: Sequence[str | datetime], names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Train at each cutoff on all rows before it and test on those up to the next; one row per cutoff.

    The last cutoff is tested on everything from it on. ``labeled`` is read once for the
    test counts and once per pass of the fits, so it should be persisted or a written table.
    A cutoff whose training rows can't train a model has no coefficients or metrics; one
    without test rows has no metrics. Rows without a time belong nowhere.
    """
    ordered = sorted({utc(c) for c in cutoffs})
    passed = sum(((F.col("as_of_ts") >= ts_lit(c)).cast("int") for c in ordered), F.lit(0))
    placed = labeled.where(F.col("as_of_ts").isNotNull()).select(*names, "label", passed.alias("_passed"))
    train = placed.where(F.col("_passed") < len(ordered)).withColumn(GROUP, F.explode(F.sequence("_passed", F.lit(len(ordered) - 1))))
    test = placed.where(F.col("_passed") > 0).withColumn(GROUP, F.col("_passed") - 1)
    fits = fit_groups(train, len(ordered), names=names)
    n_test = {r[GROUP]: r["count"] for r in test.groupBy(GROUP).count().collect()}
    measured = measure_groups(test, fits, names)
    rows = []
    for g, cutoff in enumerate(ordered):
        metrics = [measured[g][m] for m in ("accuracy", "precision", "recall", "log_loss")] if g in measured else [None] * 4
        rows.append((cutoff, fits[g].n_train, n_test.get(g, 0), fits[g].coef, fits[g].intercept, *metrics))
    return labeled.sparkSession.createDataFrame(rows, BACKTEST_SCHEMA)
