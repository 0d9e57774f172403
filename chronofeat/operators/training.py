"""Training-set assembly, time splits, preprocessing, logistic fitting and evaluation.

Splits are contiguous in time, never random. Preprocessing statistics come from the
train split only; they are single-row aggregates, so only a few numbers reach the
driver. The fit minimises sum(log loss) + 0.5 * ||coef||^2 with an unpenalised
intercept by distributed Newton steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, FEATURE_NAMES
from chronofeat.functions.timeutil import ts_lit, utc
from chronofeat.operators import models as M
from chronofeat.operators.monitoring import binary_metrics

DEFAULT_TRAIN_END = "2025-03-01 00:00:00"
DEFAULT_VAL_END = "2025-03-16 00:00:00"
SPLITS = ("train", "val", "test")


class TrainingDataError(ValueError):
    """The training data cannot produce a model (empty split, one class, all-missing feature)."""


def attach_labels(features: DataFrame, labels: DataFrame, entity_col: str = "entity_id", as_of_col: str = "as_of_ts") -> DataFrame:
    """Inner join on entity and exact decision time; only ``label`` is taken from
    the labels. Duplicate labels multiply rows; NULL keys never match."""
    lab = labels.select(F.col(entity_col), F.col(as_of_col), F.col("label").cast("int").alias("label"))
    return features.join(lab, [entity_col, as_of_col], "inner")


def time_split(df: DataFrame, train_end: str | datetime = DEFAULT_TRAIN_END,
               val_end: str | datetime = DEFAULT_VAL_END, as_of_col: str = "as_of_ts") -> DataFrame:
    """Adds ``split``: train before train_end, val up to val_end, test from val_end."""
    te, ve = utc(train_end), utc(val_end)
    if te > ve:
        raise ValueError("train_end must not be later than val_end")
    t = F.col(as_of_col)
    split = (
        F.when(t < ts_lit(te), F.lit("train"))
        .when((t >= ts_lit(te)) & (t < ts_lit(ve)), F.lit("val"))
        .when(t >= ts_lit(ve), F.lit("test"))
    )
    return df.withColumn("split", split)


def split_label_balance(split_df: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    complete = ~M.any_null([F.col(n) for n in names])
    return (
        split_df.where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("label") == 1).alias("n_positive"),
            F.count_if(complete).alias("n_complete"),
            F.min("as_of_ts").alias("first_as_of_ts"),
            F.max("as_of_ts").alias("last_as_of_ts"),
        )
        .select(
            "split",
            F.col("n").cast("bigint").alias("n"),
            F.col("n_positive").cast("bigint").alias("n_positive"),
            (F.col("n_positive") / F.col("n")).alias("positive_rate"),
            F.col("n_complete").cast("bigint").alias("n_complete"),
            "first_as_of_ts",
            "last_as_of_ts",
        )
    )


def dataset_manifest(split_df: DataFrame, dataset_version: str = "ds-default",
                     train_end: str | datetime = DEFAULT_TRAIN_END, val_end: str | datetime = DEFAULT_VAL_END,
                     feature_set_version: str = DEFAULT_FEATURE_SET.version,
                     feature_columns: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """One-row record of a training dataset: versions, split bounds, counts, columns."""
    job = F.min("materialization_job_id") if "materialization_job_id" in split_df.columns else F.lit(None).cast("string")
    agg = split_df.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "val").alias("n_val"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        job.alias("_job"),
    )
    return agg.select(
        F.lit(dataset_version).alias("dataset_version"),
        F.coalesce("_job", F.lit("unknown")).alias("feature_job_id"),
        F.lit(feature_set_version).alias("feature_set_version"),
        ts_lit(train_end).alias("train_end"),
        ts_lit(val_end).alias("val_end"),
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_val").cast("bigint").alias("n_val"),
        F.col("n_test").cast("bigint").alias("n_test"),
        F.array(*[F.lit(c) for c in feature_columns]).alias("feature_columns"),
    )


def train_means(split_df: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> list[float]:
    row = split_df.where(F.col("split") == "train").agg(*[F.avg(n).alias(n) for n in names]).take(1)[0]
    missing = [n for n in names if row[n] is None]
    if missing:
        raise TrainingDataError(f"features missing on every train row: {missing}")
    return [float(row[n]) for n in names]


def impute_mean(split_df: DataFrame, means: Sequence[float] | None = None, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """NULL features replaced by the train split's per-feature means, in every split."""
    if means is None:
        means = train_means(split_df, names)
    return split_df.withColumns({n: F.coalesce(F.col(n), F.lit(float(m))) for n, m in zip(names, means)})


def scaling(imputed: DataFrame, names: Sequence[str] = FEATURE_NAMES) -> tuple[list[float], list[float]]:
    """Mean and population standard deviation of the imputed train rows (0 -> 1)."""
    train = imputed.where(F.col("split") == "train")
    row = train.agg(
        *[F.avg(n).alias(f"m_{n}") for n in names], *[F.stddev_pop(n).alias(f"s_{n}") for n in names]
    ).take(1)[0]
    means = [float(row[f"m_{n}"]) for n in names]
    scales = []
    for n in names:
        s = row[f"s_{n}"]
        scales.append(1.0 if s is None or s == 0.0 else float(s))
    return means, scales


def standardize(imputed: DataFrame, means: Sequence[float] | None = None, scales: Sequence[float] | None = None,
                names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    if means is None or scales is None:
        means, scales = scaling(imputed, names)
    return imputed.withColumns(
        {n: (F.col(n) - F.lit(m)) / F.lit(s) for n, m, s in zip(names, means, scales)}
    )


def check_trainable(split_df: DataFrame, needed: Sequence[str] = ("val", "test")) -> int:
    """Refuse an empty or single-class train split, and any of the ``needed`` splits that is empty; returns n_train."""
    row = split_df.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "val").alias("n_val"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if((F.col("split") == "train") & (F.col("label") == 1)).alias("pos"),
    ).take(1)[0]
    if row["n_train"] == 0:
        raise TrainingDataError("empty train split")
    empty = [name for name in needed if row[f"n_{name}"] == 0]
    if empty:
        raise TrainingDataError(f"empty splits: {empty}")
    if row["pos"] == 0 or row["pos"] == row["n_train"]:
        raise TrainingDataError("the train split has only one class")
    return int(row["n_train"])


def fit_logistic(standardized_train: DataFrame, names: Sequence[str] = FEATURE_NAMES, n_train: int | None = None,
                 max_iter: int = 100, tol: float = 1e-10) -> tuple[list[float], float]:
    """L2-regularised logistic regression: minimises sum(log loss) + 0.5 * ||coef||^2
    with an unpenalised intercept (inverse strength 1), a strictly convex problem.

    Each step of Newton's method is one distributed aggregation of the gradient and
    Hessian sums over the training rows, and the driver solves a (k+1) x (k+1)
    system. It converges quadratically, so a few passes suffice.
    """
    if n_train is None:
        n_train = standardized_train.count()
    if n_train == 0:
        raise TrainingDataError("empty train split")
    import numpy as np

    k = len(names)
    xs = [F.lit(1.0)] + [F.col(n).cast("double") for n in names]
    y = F.col("label").cast("double")
    beta = np.zeros(k + 1)
    reg = np.eye(k + 1)
    reg[0, 0] = 0.0
    for _ in range(max_iter):
        z = F.lit(float(beta[0]))
        for b, x in zip(beta[1:], xs[1:]):
            z = z + F.lit(float(b)) * x
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        w = p * (F.lit(1.0) - p)
        sums = [F.sum((p - y) * xs[j]).alias(f"g{j}") for j in range(k + 1)]
        sums += [F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)]
        row = standardized_train.agg(*sums).collect()[0]
        g = np.array([row[f"g{j}"] for j in range(k + 1)]) + reg @ beta
        H = np.zeros((k + 1, k + 1))
        for i in range(k + 1):
            for j in range(i, k + 1):
                H[i, j] = H[j, i] = row[f"h{i}_{j}"]
        step = np.linalg.solve(H + reg, g)
        beta = beta - step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(beta))):
            break
    else:
        raise TrainingDataError(f"the fit did not converge in {max_iter} steps")
    return [float(b) for b in beta[1:]], float(beta[0])


def evaluate_model(split_df: DataFrame, model, names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """Per split: n, accuracy, precision, recall of a model, missing values imputed
    with the model's means and class 1 when the margin is positive."""
    vals = M.imputed({n: F.col(n) for n in names}, model)
    z = M.margin_from_row(model, vals)
    scored = split_df.where(F.col("split").isNotNull()).select(
        "split", "label", F.when(z > 0, F.lit(1)).otherwise(F.lit(0)).alias("_pred")
    )
    return binary_metrics(scored, "label", "_pred", ["split"])
