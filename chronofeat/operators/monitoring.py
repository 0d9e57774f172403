"""Monitoring: run-to-run consistency, classification metrics and drift.

NaN is treated as a missing value everywhere (Spark orders NaN above every number
and treats NaN = NaN as true, so it is turned into NULL first).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.featureset import FEATURE_NAMES
from chronofeat.functions.timeutil import utc_date
from chronofeat.operators import distribution as D
from chronofeat.operators import models as M

KEY = ["entity_id", "as_of_ts"]
FEAT_COLS = [f"feat_{n}" for n in FEATURE_NAMES]


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


# ---------------------------------------------------------------- consistency


def _sides(left: DataFrame, right: DataFrame, feat_cols: Sequence[str], prob_left: str, prob_right: str):
    lsel = left.select(
        *[F.col(k).alias(k) for k in KEY],
        F.lit(True).alias("_l"),
        *[nan_to_null(F.col(c).cast("double")).alias(f"l_{c}") for c in feat_cols],
        nan_to_null(F.col(prob_left).cast("double")).alias("l_p"),
    )
    rsel = right.select(
        *[F.col(k).alias(k) for k in KEY],
        F.lit(True).alias("_r"),
        *[nan_to_null(F.col(c).cast("double")).alias(f"r_{c}") for c in feat_cols],
        nan_to_null(F.col(prob_right).cast("double")).alias("r_p"),
    )
    return lsel, rsel


def _diff_columns(feat_cols: Sequence[str], eps_feat: float, eps_prob: float) -> dict[str, Column]:
    deltas = [F.abs(F.col(f"r_{c}") - F.col(f"l_{c}")) for c in feat_cols]
    pd_ = F.abs(F.col("r_p") - F.col("l_p"))
    feat_div = F.lit(False)
    for d in deltas:
        feat_div = feat_div | F.coalesce(d > F.lit(eps_feat), F.lit(False))
    mism = F.lit(False)
    for c in [*feat_cols, None]:
        a, b = (F.col("l_p"), F.col("r_p")) if c is None else (F.col(f"l_{c}"), F.col(f"r_{c}"))
        mism = mism | (a.isNull() != b.isNull())
    return {
        "max_feature_delta": F.greatest(*deltas) if len(deltas) > 1 else deltas[0],
        "proba_delta": pd_,
        "feature_divergent": feat_div,
        "proba_divergent": F.coalesce(pd_ > F.lit(eps_prob), F.lit(False)),
        "null_mismatch": mism,
    }


def consistency_diff(
    left: DataFrame,
    right: DataFrame,
    feat_cols: Sequence[str] = FEAT_COLS,
    prob_left: str = "proba_pos",
    prob_right: str = "proba_pos",
    eps_feat: float = 1e-6,
    eps_prob: float = 1e-4,
) -> DataFrame:
    """Inner join of two scored tables on (entity_id, as_of_ts) with per-row deltas
    and divergence flags; a value missing on one side never diverges."""
    lsel, rsel = _sides(left, right, feat_cols, prob_left, prob_right)
    j = lsel.join(rsel, KEY, "inner")
    cols = _diff_columns(feat_cols, eps_feat, eps_prob)
    return j.select(*KEY, *[v.alias(k) for k, v in cols.items()])


def consistency_report(
    left: DataFrame,
    right: DataFrame,
    feat_cols: Sequence[str] = FEAT_COLS,
    prob_left: str = "proba_pos",
    prob_right: str = "proba_pos",
    eps_feat: float = 1e-6,
    eps_prob: float = 1e-4,
    max_samples: int = 20,
) -> DataFrame:
    """One-row verdict. One full outer join gives the matched pairs and the rows of
    either side without a partner; the sample keys are a distributed top-n."""
    lsel, rsel = _sides(left, right, feat_cols, prob_left, prob_right)
    j = lsel.join(rsel, KEY, "full_outer")
    cols = _diff_columns(feat_cols, eps_feat, eps_prob)
    matched = F.col("_l").isNotNull() & F.col("_r").isNotNull()
    rows = j.select(
        *KEY,
        matched.alias("_m"),
        *[F.when(matched, v).alias(k) for k, v in cols.items()],
    )
    agg = rows.agg(
        F.count_if(F.col("_m")).alias("n_matched"),
        F.count_if(F.col("_m") & F.col("feature_divergent")).alias("n_divergent_features"),
        F.count_if(F.col("_m") & F.col("proba_divergent")).alias("n_divergent_proba"),
        F.coalesce(F.max("max_feature_delta"), F.lit(0.0)).alias("max_abs_feature_delta"),
        F.coalesce(F.max("proba_delta"), F.lit(0.0)).alias("max_abs_proba_delta"),
        F.count_if(F.col("_m") & F.col("null_mismatch")).alias("n_null_mismatch"),
        F.count_if(~F.col("_m")).alias("n_unmatched"),
    )
    passed = (F.col("n_matched") > 0) & (F.col("n_divergent_features") == 0) & (F.col("n_divergent_proba") == 0)
    report = agg.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("n_matched", "n_divergent_features", "n_divergent_proba")],
        "max_abs_feature_delta",
        "max_abs_proba_delta",
        passed.alias("passed"),
        F.col("n_null_mismatch").cast("bigint").alias("n_null_mismatch"),
        F.col("n_unmatched").cast("bigint").alias("n_unmatched"),
        (passed & (F.col("n_null_mismatch") == 0) & (F.col("n_unmatched") == 0)).alias("passed_strict"),
    )
    sample = (
        rows.where(F.col("_m") & (F.col("feature_divergent") | F.col("proba_divergent")))
        .select(*KEY)
        .orderBy(*KEY)
        .limit(max_samples)
        .agg(F.array_sort(F.collect_list(F.struct(*KEY))).alias("sample_keys"))
    )
    one = F.lit(1).alias("_one")
    return report.select("*", one).join(sample.select("*", one), "_one", "left_outer").select(
        *report.columns, F.coalesce("sample_keys", F.array().cast("array<struct<entity_id:string,as_of_ts:timestamp>>")).alias("sample_keys")
    )


def divergent_sample(diff: DataFrame, n: int = 20) -> DataFrame:
    """The first n divergent pairs of a diff, by key (a distributed top-n)."""
    return (
        diff.where(F.col("feature_divergent") | F.col("proba_divergent"))
        .select(*KEY, "feature_divergent", "proba_divergent")
        .orderBy(*KEY)
        .limit(n)
    )


# ---------------------------------------------------------------- classification


def _rate(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(
    scored: DataFrame, labels: DataFrame, by: Sequence[str | Column] = ("materialization_job_id",)
) -> DataFrame:
    """Accuracy, precision and recall of predictions against labels per group.

    Repeated rows on either side multiply pairs; both sides are first reduced to
    counts per (key, class) so the join moves counts, not copies.
    """
    by_cols = [F.col(b) if isinstance(b, str) else b for b in by]
    by_names = [b if isinstance(b, str) else f"_g{i}" for i, b in enumerate(by)]
    left = scored.select(*KEY, "prediction", *[c.alias(n) for c, n in zip(by_cols, by_names)])
    left = left.groupBy(*KEY, "prediction", *by_names).agg(F.count(F.lit(1)).alias("_nl"))
    right = labels.groupBy(*KEY, "label").agg(F.count(F.lit(1)).alias("_nr"))
    pairs = left.join(right, KEY, "inner").withColumn("_w", F.col("_nl") * F.col("_nr"))
    scored_ = F.col("prediction") != -1

    def wsum(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_w")).otherwise(F.lit(0)))

    agg = pairs.groupBy(*by_names).agg(
        wsum(scored_).alias("n"),
        wsum(~scored_).alias("n_unscored"),
        wsum(scored_ & (F.col("prediction") == F.col("label"))).alias("_correct"),
        wsum(scored_ & (F.col("prediction") == 1) & (F.col("label") == 1)).alias("_tp"),
        wsum(scored_ & (F.col("prediction") == 1) & (F.col("label") != 1)).alias("_fp"),
        wsum(scored_ & (F.col("prediction") != 1) & (F.col("label") == 1)).alias("_fn"),
    )
    return agg.select(
        *by_names,
        F.col("n").cast("bigint").alias("n"),
        F.col("n_unscored").cast("bigint").alias("n_unscored"),
        _rate(F.col("_correct"), F.col("n")).alias("accuracy"),
        _rate(F.col("_tp"), F.col("_tp") + F.col("_fp")).alias("precision"),
        _rate(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("recall"),
    )


def classification_metrics_by_day(scored: DataFrame, labels: DataFrame) -> DataFrame:
    out = classification_metrics(scored, labels, ("materialization_job_id", utc_date(F.col("as_of_ts"))))
    return out.withColumnRenamed("_g1", "day").select(
        "materialization_job_id", "day", "n", "n_unscored", "accuracy", "precision", "recall"
    )


def binary_metrics(df: DataFrame, y_true: str, y_pred: str, by: Sequence[str] = ()) -> DataFrame:
    """n, accuracy, precision, recall (positive class 1, zero denominators give 0)."""
    t, p = F.col(y_true), F.col(y_pred)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t == p).alias("_c"),
        F.count_if((p == 1) & (t == 1)).alias("_tp"),
        F.count_if((p == 1) & (t != 1)).alias("_fp"),
        F.count_if((p != 1) & (t == 1)).alias("_fn"),
    )
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        _rate(F.col("_c"), F.col("n")).alias("accuracy"),
        _rate(F.col("_tp"), F.col("_tp") + F.col("_fp")).alias("precision"),
        _rate(F.col("_tp"), F.col("_tp") + F.col("_fn")).alias("recall"),
    )


def misprediction_report(scored: DataFrame, labels: DataFrame, registry: DataFrame, top_k: int = 3) -> DataFrame:
    """Scored pairs whose class differs from the label, with the run model's top
    features by global importance."""
    tops = M.broadcast_if_small(M.top_features(registry, top_k), M.MAX_BROADCAST_MODELS)
    pairs = scored.where(F.col("prediction") != -1).join(labels.select(*KEY, "label"), KEY, "inner")
    wrong = pairs.where(F.col("label") != F.col("prediction"))
    return wrong.join(tops, "model_version", "left").select(
        "materialization_job_id",
        *KEY,
        "label",
        "prediction",
        nan_to_null(F.col("proba_pos")).alias("proba_pos"),
        F.coalesce("top_features", F.array().cast("array<string>")).alias("top_features"),
    )


# ---------------------------------------------------------------- drift


def _long_values(df: DataFrame, cols: Sequence[str], side: int) -> DataFrame:
    """(feature, side, value) for the listed columns, NULL and NaN dropped."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("s")
    ).select(F.col("s.feature").alias("feature"), F.lit(side).alias("side"), F.col("s.value").alias("value"))
    return stacked.where(F.col("value").isNotNull() & ~F.isnan("value"))


def psi_table(reference: DataFrame, current: DataFrame, cols: Sequence[str], buckets: int = 10,
              exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """PSI per column on bins at the baseline's quantiles (exact, or approximate
    with ``percentile_approx`` for very large baselines). Returns (feature, psi)."""
    ref = _long_values(reference, cols, 0)
    cur = _long_values(current, cols, 1)
    probs = [float(q) for q in np.linspace(0.0, 1.0, buckets + 1)]
    if exact:
        qs = D.exact_quantiles(ref, "feature", "value", probs)
        edges = qs.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))
    else:
        edges = ref.groupBy("feature").agg(
            F.array_sort(F.array_distinct(F.percentile_approx("value", probs, accuracy))).alias("edges")
        )
    return _psi_from_edges(ref, cur, edges, cols)


def _psi_from_edges(ref: DataFrame, cur: DataFrame, edges: DataFrame, cols: Sequence[str]) -> DataFrame:
    both = ref.unionByName(cur)
    n = both.groupBy("feature").agg(
        F.count_if(F.col("side") == 0).alias("n_e"), F.count_if(F.col("side") == 1).alias("n_a")
    )
    e = F.broadcast(edges)
    binned = both.join(e, "feature", "inner").select(
        "feature",
        "side",
        F.when(
            (F.col("value") >= F.element_at("edges", 1)) & (F.col("value") <= F.element_at("edges", -1)) & (F.size("edges") >= 2),
            F.least(F.size(F.filter("edges", lambda x: x <= F.col("value"))), F.size("edges") - 1),
        ).alias("bin"),
    ).where(F.col("bin").isNotNull())
    cnt = binned.groupBy("feature", "bin").agg(
        F.count_if(F.col("side") == 0).alias("c_e"), F.count_if(F.col("side") == 1).alias("c_a")
    )
    all_bins = edges.select("feature", "edges", F.explode(F.sequence(F.lit(1), F.greatest(F.size("edges") - 1, F.lit(1)))).alias("bin"))
    full = all_bins.join(cnt, ["feature", "bin"], "left").join(n, "feature", "left")
    ee = F.least(F.greatest(F.try_divide(F.coalesce("c_e", F.lit(0)), F.col("n_e")), F.lit(1e-6)), F.lit(1.0))
    aa = F.least(F.greatest(F.try_divide(F.coalesce("c_a", F.lit(0)), F.col("n_a")), F.lit(1e-6)), F.lit(1.0))
    term = (aa - ee) * F.log(aa / ee)
    per = full.groupBy("feature").agg(
        F.sum(term).alias("_s"), F.max(F.size("edges")).alias("_ne"), F.max("n_e").alias("n_e"), F.max("n_a").alias("n_a")
    )
    value = F.when(F.col("n_e").isNull() | F.col("n_a").isNull() | (F.col("n_e") == 0) | (F.col("n_a") == 0), F.lit(None).cast("double")).when(
        F.col("_ne") < 2, F.lit(0.0)
    ).otherwise(F.col("_s"))
    names = _feature_names_df(ref.sparkSession, cols)
    return names.join(per, "feature", "left").select(
        F.regexp_replace("feature", "^feat_", "").alias("feature"), value.alias("psi")
    )


def _feature_names_df(spark, cols: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in cols], "feature string")


def ks_table(reference: DataFrame, current: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Two-sample KS distance per column: max |F_ref(x) - F_cur(x)| over pooled values."""
    both = _long_values(reference, cols, 0).unionByName(_long_values(current, cols, 1))
    counts = both.groupBy("feature", "value").agg(
        F.count_if(F.col("side") == 0).alias("ca"), F.count_if(F.col("side") == 1).alias("cb")
    )
    n = both.groupBy("feature").agg(
        F.count_if(F.col("side") == 0).alias("na"), F.count_if(F.col("side") == 1).alias("nb")
    )
    cum = D.cumulative_counts(counts, "feature", "value", ["ca", "cb"])
    gaps = cum.join(F.broadcast(n), "feature", "inner").select(
        "feature", F.abs(F.try_divide("cum_ca", "na") - F.try_divide("cum_cb", "nb")).alias("gap"),
        "na", "nb",
    )
    per = gaps.groupBy("feature").agg(F.max("gap").alias("ks"), F.max("na").alias("na"), F.max("nb").alias("nb"))
    names = _feature_names_df(reference.sparkSession, cols)
    return names.join(per, "feature", "left").select(
        F.regexp_replace("feature", "^feat_", "").alias("feature"),
        F.when((F.col("na") > 0) & (F.col("nb") > 0), F.col("ks")).alias("ks"),
    )


def value_counts(reference: DataFrame, current: DataFrame, cols: Sequence[str]) -> DataFrame:
    both = _long_values(reference, cols, 0).unionByName(_long_values(current, cols, 1))
    per = both.groupBy("feature").agg(
        F.count_if(F.col("side") == 0).cast("bigint").alias("n_reference"),
        F.count_if(F.col("side") == 1).cast("bigint").alias("n_current"),
    )
    names = _feature_names_df(reference.sparkSession, cols)
    return names.join(per, "feature", "left").select(
        F.regexp_replace("feature", "^feat_", "").alias("feature"),
        F.coalesce("n_reference", F.lit(0).cast("bigint")).alias("n_reference"),
        F.coalesce("n_current", F.lit(0).cast("bigint")).alias("n_current"),
    )


def shared_feature_columns(reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> list[str]:
    cols = []
    for f in features:
        c = f if f.startswith("feat_") else f"feat_{f}"
        if c in reference.columns and c in current.columns:
            cols.append(c)
    return cols


def feature_drift(reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """PSI (10 buckets) and KS side by side for each listed feature present on both sides."""
    cols = shared_feature_columns(reference, current, features)
    if not cols:
        spark = reference.sparkSession
        return spark.createDataFrame([], "feature string, psi double, ks double, n_reference bigint, n_current bigint")
    p = psi_table(reference, current, cols)
    k = ks_table(reference, current, cols)
    n = value_counts(reference, current, cols)
    return p.join(k, "feature").join(n, "feature").select("feature", "psi", "ks", "n_reference", "n_current")


def prediction_shift(reference: DataFrame, current: DataFrame, ref_col: str = "proba_pos", cur_col: str = "proba_pos",
                     bins: int = 20) -> DataFrame:
    """Half the L1 distance of two equal-width histograms over the pooled range
    (as densities, and as shares) and the two means."""
    r = reference.select(F.lit(0).alias("side"), F.col(ref_col).cast("double").alias("v"))
    c = current.select(F.lit(1).alias("side"), F.col(cur_col).cast("double").alias("v"))
    both = r.unionByName(c).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = both.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).take(1)[0]
    spark = reference.sparkSession
    schema = "total_variation_approx double, total_variation double, mean_reference double, mean_current double"
    if stats["lo"] is None:
        return spark.createDataFrame([(None, None, None, None)], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if hi <= lo:
        hi = lo + 1.0
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins + 1)]
    edges[-1] = hi
    widths = [edges[i + 1] - edges[i] for i in range(bins)]
    ed = F.array(*[F.lit(x) for x in edges])
    binned = both.select(
        "side",
        "v",
        F.least(F.size(F.filter(ed, lambda x: x <= F.col("v"))) - 1, F.lit(bins - 1)).alias("bin"),
    )
    cnt = binned.groupBy("bin").agg(
        F.count_if(F.col("side") == 0).alias("cr"), F.count_if(F.col("side") == 1).alias("cc")
    )
    tot = both.agg(
        F.count_if(F.col("side") == 0).alias("nr"),
        F.count_if(F.col("side") == 1).alias("nc"),
        F.avg(F.when(F.col("side") == 0, F.col("v"))).alias("mean_reference"),
        F.avg(F.when(F.col("side") == 1, F.col("v"))).alias("mean_current"),
    )
    width = F.element_at(F.array(*[F.lit(w) for w in widths]), F.col("bin") + 1)
    one = F.lit(1).alias("_one")
    j = cnt.select("*", one).join(F.broadcast(tot.select("*", one)), "_one", "inner")
    sr = F.try_divide(F.col("cr"), F.col("nr"))
    sc = F.try_divide(F.col("cc"), F.col("nc"))
    per = j.select(
        F.abs(sr / width - sc / width).alias("_d"),
        F.abs(sr - sc).alias("_s"),
        "mean_reference",
        "mean_current",
    ).agg(
        (F.lit(0.5) * F.sum("_d")).alias("total_variation_approx"),
        (F.lit(0.5) * F.sum("_s")).alias("total_variation"),
        F.first("mean_reference").alias("mean_reference"),
        F.first("mean_current").alias("mean_current"),
    )
    return per


def drift_report(reference: DataFrame, current: DataFrame, features: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """(subject, metric, value) rows: psi and ks per shared feature, and the four
    prediction-shift metrics for subject 'prediction'."""
    fd = feature_drift(reference, current, features)
    feat_rows = fd.select(
        F.col("feature").alias("subject"),
        F.explode(F.array(
            F.struct(F.lit("psi").alias("metric"), F.col("psi").alias("value")),
            F.struct(F.lit("ks").alias("metric"), F.col("ks").alias("value")),
        )).alias("m"),
    ).select("subject", "m.metric", "m.value")
    rc = "proba_pos" if "proba_pos" in reference.columns else "prediction"
    cc = "proba_pos" if "proba_pos" in current.columns else "prediction"
    ps = prediction_shift(reference, current, rc, cc)
    pred_rows = ps.select(
        F.lit("prediction").alias("subject"),
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in ("total_variation_approx", "total_variation", "mean_reference", "mean_current")
        ])).alias("m"),
    ).select("subject", "m.metric", "m.value")
    return feat_rows.unionByName(pred_rows)
