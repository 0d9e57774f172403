"""Independent DuckDB statements of what several jobs return, over the input tables
registered as views under their own names. Tests compare the Spark jobs with
them. They are written as direct range joins and filters, so they share no plan
with the Spark window implementation.
"""

from __future__ import annotations

import re


def _exact_mean(sql: str) -> str:
    """Expand EXACT_MEAN(v, cond): the exact sum of the values (each taken at its
    shortest decimal form as DECIMAL(30,18); doubles of magnitude 1e12 or more are
    summed apart) rounded once, over the count.
    The decimal goes to a double through its text form, which rounds correctly."""

    def rep(m):
        v, cond = m.group(1), m.group(2)
        small = f"sum(CAST(CAST({v} AS VARCHAR) AS DECIMAL(30,18))) FILTER (WHERE ({cond}) AND abs({v}) < 1e12)"
        big = f"coalesce(sum({v}) FILTER (WHERE ({cond}) AND NOT abs({v}) < 1e12), 0.0)"
        n = f"count({v}) FILTER (WHERE {cond})"
        exact = f"CAST(CAST({small} AS VARCHAR) AS DOUBLE)"
        return f"CASE WHEN {n} > 0 THEN (coalesce({exact}, 0.0) + {big}) / {n} END"

    return re.sub(r"EXACT_MEAN\(([^,]+), ((?:[^()]|\([^()]*\))+)\)", rep, sql)


def _isnan(x: str) -> str:
    """NaN test that does not rely on column statistics of the scanned file."""
    return f"(CAST({x} AS VARCHAR) IN ('nan', '-nan'))"

# Validation of raw events and the rows the event store keeps (one per event_id).
STORED_EVENTS_CTE = r"""
raw_t AS (
  SELECT *, regexp_replace(payload, '^\s+|\s+$', '', 'g') AS tp FROM entity_events
),
raw_v AS (
  SELECT *,
    (payload IS NULL OR tp = '') AS blank,
    CASE WHEN payload IS NULL OR tp = '' THEN NULL
         WHEN json_valid(tp) AND left(tp, 1) = '{' THEN true ELSE false END AS is_obj
  FROM raw_t
),
raw_k AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(tp, '$.value') END AS vt,
    CASE WHEN is_obj THEN json_extract_string(tp, '$.value') END AS vs
  FROM raw_v
),
normalized AS (
  SELECT event_id, entity_id, event_type, occurred_at, ingested_at, payload, tp,
    CASE
      WHEN event_id IS NULL THEN 'missing_event_id'
      WHEN entity_id IS NULL THEN 'missing_entity_id'
      WHEN event_type IS NULL THEN 'missing_event_type'
      WHEN occurred_at IS NULL THEN 'missing_occurred_at'
      WHEN ingested_at IS NULL THEN 'missing_ingested_at'
      WHEN blank THEN NULL
      WHEN NOT is_obj THEN 'bad_payload'
      WHEN vt IS NULL OR vt IN ('NULL', 'BOOLEAN', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
      WHEN vt = 'VARCHAR'
           AND regexp_full_match(vs, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
           AND isfinite(TRY_CAST(trim(vs) AS DOUBLE)) THEN NULL
      ELSE 'bad_value'
    END AS reject_reason,
    CASE
      WHEN blank OR vt IS NULL OR vt = 'NULL' THEN 0.0
      WHEN vt = 'BOOLEAN' THEN CASE WHEN vs = 'true' THEN 1.0 ELSE 0.0 END
      WHEN vt = 'VARCHAR' THEN TRY_CAST(trim(vs) AS DOUBLE)
      ELSE TRY_CAST(vs AS DOUBLE)
    END AS value,
    (NOT coalesce(blank, false) AND vt IS NOT NULL AND vt <> 'NULL') AS has_value
  FROM raw_k
),
stored AS (
  SELECT event_id, entity_id, event_type, occurred_at, ingested_at, value, has_value,
         CASE WHEN payload IS NULL OR tp = '' THEN '{}' ELSE tp END AS payload_text
  FROM normalized
  WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ingested_at, occurred_at, payload_text, event_type, entity_id) = 1
)
"""

_FEATURES_AT_KEYS = """
feats AS (
  SELECT k.entity_id, k.as_of_ts,
    EXACT_MEAN(e.value, e.event_type = 'interaction' AND e.occurred_at > k.as_of_ts - INTERVAL 7 DAY)
      AS rolling_mean_value_7d,
    CAST(count(e.event_id) FILTER (WHERE e.event_type = 'click'
                           AND e.occurred_at > k.as_of_ts - INTERVAL 7 DAY) AS DOUBLE) AS count_clicks_7d,
    (epoch_us(k.as_of_ts) - epoch_us(max(e.occurred_at) FILTER (WHERE e.event_type = 'click'))) / 1e6
      AS recency_seconds_since_last_click,
    CAST(count(e.event_id) FILTER (WHERE e.occurred_at > k.as_of_ts - INTERVAL 24 HOUR) AS DOUBLE)
      AS count_events_24h
  FROM (SELECT DISTINCT entity_id, as_of_ts FROM {keys}) k
  LEFT JOIN stored e ON e.entity_id = k.entity_id AND e.occurred_at <= k.as_of_ts
  GROUP BY k.entity_id, k.as_of_ts
)
"""

_WARNINGS = """concat_ws(';',
    CASE WHEN f.rolling_mean_value_7d IS NULL THEN 'no_interactions_in_7d_window' END,
    CASE WHEN f.recency_seconds_since_last_click IS NULL THEN 'no_click_history' END)"""

# Features of every decision key row (repeats kept) from the stored events.
POINT_IN_TIME_FEATURES_SQL = (
    "WITH "
    + STORED_EVENTS_CTE
    + ","
    + _FEATURES_AT_KEYS.format(keys="decision_keys")
    + f"""
SELECT k.entity_id, k.as_of_ts, '1.0.0' AS feature_set_version,
  f.rolling_mean_value_7d, f.count_clicks_7d, f.recency_seconds_since_last_click, f.count_events_24h,
  {_WARNINGS} AS warnings
FROM decision_keys k JOIN feats f USING (entity_id, as_of_ts)
"""
)

# Every stored entity at every UTC midnight of 2025-01-02 .. 2025-04-01, with features.
DAILY_FEATURE_GRID_SQL = (
    "WITH "
    + STORED_EVENTS_CTE
    + """,
grid AS (
  SELECT DISTINCT s.entity_id, g.as_of_ts
  FROM stored s,
       (SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-02 00:00:00+00',
                                      TIMESTAMPTZ '2025-04-01 00:00:00+00', INTERVAL 1 DAY)) AS as_of_ts) g
),"""
    + _FEATURES_AT_KEYS.format(keys="grid")
    + f"""
SELECT f.entity_id, f.as_of_ts, '1.0.0' AS feature_set_version,
  f.rolling_mean_value_7d, f.count_clicks_7d, f.recency_seconds_since_last_click, f.count_events_24h,
  {_WARNINGS} AS warnings
FROM feats f
"""
)

EVENT_REJECT_SUMMARY_SQL = (
    "WITH "
    + STORED_EVENTS_CTE
    + """
SELECT coalesce(reject_reason, 'accepted') AS reject_reason,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_event_ids
FROM normalized GROUP BY 1
"""
)

DISTINCT_ENTITIES_SQL = (
    "WITH "
    + STORED_EVENTS_CTE
    + """
SELECT entity_id, CAST(count(*) AS BIGINT) AS n_events,
       min(occurred_at) AS first_occurred_at, max(occurred_at) AS last_occurred_at
FROM stored GROUP BY entity_id
"""
)


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n"


_T = "TIMESTAMPTZ '{}+00'"
AS_OF = _T.format("2025-02-15 00:00:00")
NOW = _T.format("2025-04-06 00:00:00")

DEDUPE_EVENTS_SQL = """
SELECT event_id, entity_id, event_type, occurred_at, ingested_at, payload, CAST(copies AS BIGINT) AS copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS copies,
         row_number() OVER (PARTITION BY event_id ORDER BY ingested_at NULLS LAST, occurred_at NULLS LAST,
                            payload NULLS LAST, event_type NULLS LAST, entity_id NULLS LAST) AS rn
  FROM entity_events)
WHERE rn = 1
"""

PAYLOAD_VALUE_SQL = _with(STORED_EVENTS_CTE) + "SELECT event_id, event_type, value, has_value FROM stored"

EVENTS_IN_WINDOW_SQL = _with(STORED_EVENTS_CTE) + f"""
SELECT event_id, entity_id, event_type, occurred_at FROM stored
WHERE occurred_at > {AS_OF} - INTERVAL 7 DAY AND occurred_at <= {AS_OF} AND event_type = 'click'
"""

_GRID = """
grid AS (
  SELECT DISTINCT s.entity_id, g.as_of_ts
  FROM stored s,
       (SELECT unnest(generate_series(TIMESTAMPTZ '2025-01-02 00:00:00+00',
                                      TIMESTAMPTZ '2025-04-01 00:00:00+00', INTERVAL 1 DAY)) AS as_of_ts) g
)
"""

ENTITY_TIME_GRID_SQL = _with(STORED_EVENTS_CTE, _GRID) + "SELECT entity_id, as_of_ts FROM grid"

_KD = "kd AS (SELECT DISTINCT entity_id, as_of_ts FROM decision_keys)"

ROLLING_MEAN_7D_SQL = _with(STORED_EVENTS_CTE, _KD, """
f AS (
  SELECT k.entity_id, k.as_of_ts, EXACT_MEAN(e.value, true) AS value_mean, count(e.event_id) AS n
  FROM kd k LEFT JOIN stored e
    ON e.entity_id = k.entity_id AND e.event_type = 'interaction'
   AND e.occurred_at > k.as_of_ts - INTERVAL 7 DAY AND e.occurred_at <= k.as_of_ts
  GROUP BY 1, 2)
""") + """
SELECT k.entity_id, k.as_of_ts, f.value_mean, CAST(f.n AS BIGINT) AS n
FROM decision_keys k JOIN f USING (entity_id, as_of_ts)
"""


def _count_sql(type_filter: str, interval: str) -> str:
    return _with(STORED_EVENTS_CTE, _KD, f"""
f AS (
  SELECT k.entity_id, k.as_of_ts, CAST(count(e.event_id) AS DOUBLE) AS count
  FROM kd k LEFT JOIN stored e
    ON e.entity_id = k.entity_id {type_filter}
   AND e.occurred_at > k.as_of_ts - INTERVAL {interval} AND e.occurred_at <= k.as_of_ts
  GROUP BY 1, 2)
""") + """
SELECT k.entity_id, k.as_of_ts, f.count FROM decision_keys k JOIN f USING (entity_id, as_of_ts)
"""


ROLLING_COUNT_BY_TYPE_SQL = _count_sql("AND e.event_type = 'click'", "7 DAY")
ROLLING_COUNT_ALL_SQL = _count_sql("", "24 HOUR")

CLICK_RECENCY_SQL = _with(STORED_EVENTS_CTE, _KD, """
f AS (
  SELECT k.entity_id, k.as_of_ts, max(e.occurred_at) AS last_click_at
  FROM kd k LEFT JOIN stored e
    ON e.entity_id = k.entity_id AND e.event_type = 'click' AND e.occurred_at <= k.as_of_ts
  GROUP BY 1, 2)
""") + """
SELECT k.entity_id, k.as_of_ts, f.last_click_at,
       (epoch_us(k.as_of_ts) - epoch_us(f.last_click_at)) / 1e6 AS recency_seconds
FROM decision_keys k JOIN f USING (entity_id, as_of_ts)
"""

LATEST_FEATURES_SQL = _with(
    STORED_EVENTS_CTE,
    "lastk AS (SELECT entity_id, max(occurred_at) AS as_of_ts FROM stored GROUP BY entity_id)",
    _FEATURES_AT_KEYS.format(keys="lastk"),
) + f"""
SELECT f.entity_id, f.as_of_ts, '1.0.0' AS feature_set_version,
  f.rolling_mean_value_7d, f.count_clicks_7d, f.recency_seconds_since_last_click, f.count_events_24h,
  {_WARNINGS} AS warnings
FROM feats f
"""

LOOKUP_LATEST_SQL = """
SELECT k.entity_id, k.as_of_ts, o.entity_id IS NOT NULL AS found, o.feature_set_version, o.last_updated_at,
       o.as_of_ts AS cached_as_of_ts, o.rolling_mean_value_7d, o.count_clicks_7d,
       o.recency_seconds_since_last_click, o.count_events_24h
FROM decision_keys k LEFT JOIN online_features o ON o.entity_id = k.entity_id
"""

# Online cache health at 2025-04-06 00:00 UTC with a 24 h staleness limit.
ONLINE_CACHE_STALENESS_SQL = """
WITH c AS (
  SELECT *, epoch_us(TIMESTAMPTZ '2025-04-06 00:00:00+00') - epoch_us(last_updated_at) > 86400000000 AS stale
  FROM online_features)
SELECT feature_set_version,
       count(*) AS n_rows,
       count(*) FILTER (WHERE stale) AS n_stale,
       count(*) FILTER (WHERE NOT stale) AS n_fresh,
       count(*) FILTER (WHERE NOT stale AND feature_set_version = '1.0.0') AS n_servable,
       count(*) FILTER (WHERE rolling_mean_value_7d IS NULL OR count_clicks_7d IS NULL
                        OR recency_seconds_since_last_click IS NULL OR count_events_24h IS NULL) AS n_incomplete,
       min(last_updated_at) AS oldest_update,
       max(last_updated_at) AS newest_update,
       (epoch_us(TIMESTAMPTZ '2025-04-06 00:00:00+00') - epoch_us(min(last_updated_at))) / 1e6 AS max_age_seconds
FROM c GROUP BY feature_set_version
"""

_REG = "reg AS (SELECT * FROM model_registry QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY trained_at) = 1)"
_PROD = """
prod AS (
  SELECT p.model_version, p.promoted_at, r.feature_set_version
  FROM model_promotions p JOIN reg r USING (model_version)
  ORDER BY p.promoted_at DESC, p.model_version DESC LIMIT 1)
"""

PRODUCTION_MODEL_SQL = _with(_REG, _PROD) + "SELECT model_version, promoted_at, feature_set_version FROM prod"

REGISTER_MODELS_SQL = _with(_REG, _PROD) + """
SELECT r.model_version, r.feature_set_version, r.trained_at, CAST(len(r.feature_names) AS INTEGER) AS feature_count,
       CAST(coalesce(p.n, 0) AS BIGINT) AS times_promoted, p.last_promoted_at,
       r.model_version IN (SELECT model_version FROM prod) AS is_production
FROM reg r LEFT JOIN (SELECT model_version, count(*) AS n, max(promoted_at) AS last_promoted_at
                      FROM model_promotions GROUP BY 1) p USING (model_version)
"""

FEATURE_IMPORTANCE_SQL = _with(_REG, """
x AS (
  SELECT model_version, unnest(feature_names) AS feature_name, unnest(coef) AS c,
         unnest(range(1, len(feature_names) + 1)) AS position
  FROM reg),
y AS (SELECT *, abs(c) / (sum(abs(c)) OVER (PARTITION BY model_version) + 1e-12) AS importance FROM x)
""") + """
SELECT model_version, feature_name, CAST(position AS INTEGER) AS position, importance,
       CAST(row_number() OVER (PARTITION BY model_version ORDER BY importance DESC, position) AS INTEGER) AS rank
FROM y
"""

ROUTE_MODELS_SQL = _with(_REG, _PROD) + """
SELECT q.request_id, q.resolved_model, r.feature_set_version AS model_feature_set_version,
  CASE WHEN q.resolved_model IS NULL THEN 'no_model'
       WHEN r.model_version IS NULL THEN 'unknown_model'
       WHEN r.feature_set_version <> '1.0.0' THEN 'version_mismatch'
       ELSE 'ok' END AS route_status
FROM (SELECT *, coalesce(nullif(model_version, ''), (SELECT model_version FROM prod)) AS resolved_model
      FROM score_requests) q
LEFT JOIN reg r ON r.model_version = q.resolved_model
"""

_FEATS = ["rolling_mean_value_7d", "count_clicks_7d", "recency_seconds_since_last_click", "count_events_24h"]


def _nan(c: str) -> str:
    return f"CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END"


_SIDES = """
l AS (SELECT entity_id, as_of_ts, {lf}, {lp} AS l_p FROM scored_runs WHERE materialization_job_id = 'run-2025-02-01-a1f3'),
r AS (SELECT entity_id, as_of_ts, {rf}, {rp} AS r_p FROM scored_runs WHERE materialization_job_id = 'run-2025-03-01-9c2e')
""".format(
    lf=", ".join(f"{_nan('feat_' + f)} AS l_{f}" for f in _FEATS),
    lp=_nan("proba_pos"),
    rf=", ".join(f"{_nan('feat_' + f)} AS r_{f}" for f in _FEATS),
    rp=_nan("proba_pos"),
)


def _diff_select(prefix: str = "") -> str:
    deltas = [f"abs({prefix}r_{f} - {prefix}l_{f})" for f in _FEATS]
    feat_div = " OR ".join(f"coalesce({d} > 1e-6, false)" for d in deltas)
    mism = " OR ".join(
        f"(({prefix}l_{c} IS NULL) <> ({prefix}r_{c} IS NULL))" for c in [*_FEATS, "p"]
    ).replace(f"l_p", "l_p")
    return f"""
  list_max(list_filter([{', '.join(deltas)}], lambda x: x IS NOT NULL)) AS max_feature_delta,
  abs({prefix}r_p - {prefix}l_p) AS proba_delta,
  ({feat_div}) AS feature_divergent,
  coalesce(abs({prefix}r_p - {prefix}l_p) > 1e-4, false) AS proba_divergent,
  ({mism}) AS null_mismatch"""


CONSISTENCY_DIFF_SQL = _with(_SIDES) + f"""
SELECT entity_id, as_of_ts, {_diff_select()}
FROM l JOIN r USING (entity_id, as_of_ts)
"""

CONSISTENCY_REPORT_SQL = _with(_SIDES, f"""
d AS (SELECT entity_id, as_of_ts, {_diff_select()} FROM l JOIN r USING (entity_id, as_of_ts)),
un AS (SELECT (SELECT count(*) FROM l ANTI JOIN r USING (entity_id, as_of_ts))
            + (SELECT count(*) FROM r ANTI JOIN l USING (entity_id, as_of_ts)) AS n_unmatched),
agg AS (
  SELECT CAST(count(*) AS BIGINT) AS n_matched,
         CAST(count(*) FILTER (WHERE feature_divergent) AS BIGINT) AS n_divergent_features,
         CAST(count(*) FILTER (WHERE proba_divergent) AS BIGINT) AS n_divergent_proba,
         coalesce(max(max_feature_delta), 0.0) AS max_abs_feature_delta,
         coalesce(max(proba_delta), 0.0) AS max_abs_proba_delta,
         CAST(count(*) FILTER (WHERE null_mismatch) AS BIGINT) AS n_null_mismatch
  FROM d),
smp AS (
  SELECT coalesce(list({{'entity_id': entity_id, 'as_of_ts': as_of_ts}} ORDER BY entity_id, as_of_ts), []) AS sample_keys
  FROM (SELECT entity_id, as_of_ts FROM d WHERE feature_divergent OR proba_divergent
        ORDER BY entity_id, as_of_ts LIMIT 20))
""") + """
SELECT n_matched, n_divergent_features, n_divergent_proba, max_abs_feature_delta, max_abs_proba_delta,
       (n_matched > 0 AND n_divergent_features = 0 AND n_divergent_proba = 0) AS passed,
       n_null_mismatch, CAST(n_unmatched AS BIGINT) AS n_unmatched,
       (n_matched > 0 AND n_divergent_features = 0 AND n_divergent_proba = 0
        AND n_null_mismatch = 0 AND n_unmatched = 0) AS passed_strict,
       sample_keys
FROM agg, un, smp
"""

DIVERGENT_SAMPLE_SQL = _with(_SIDES, f"d AS (SELECT entity_id, as_of_ts, {_diff_select()} FROM l JOIN r USING (entity_id, as_of_ts))") + """
SELECT entity_id, as_of_ts, feature_divergent, proba_divergent FROM d
WHERE feature_divergent OR proba_divergent ORDER BY entity_id, as_of_ts LIMIT 20
"""


def _metrics(group: str, group_sel: str) -> str:
    return f"""
WITH pairs AS (
  SELECT s.materialization_job_id, s.as_of_ts, s.prediction, l.label
  FROM scored_runs s JOIN outcome_labels l USING (entity_id, as_of_ts))
SELECT {group_sel},
  CAST(count(*) FILTER (WHERE prediction <> -1) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE prediction = -1) AS BIGINT) AS n_unscored,
  coalesce(count(*) FILTER (WHERE prediction <> -1 AND prediction = label)
           / nullif(count(*) FILTER (WHERE prediction <> -1), 0), 0.0) AS accuracy,
  coalesce(count(*) FILTER (WHERE prediction = 1 AND label = 1)
           / nullif(count(*) FILTER (WHERE prediction = 1), 0), 0.0) AS precision,
  coalesce(count(*) FILTER (WHERE prediction = 1 AND label = 1)
           / nullif(count(*) FILTER (WHERE prediction <> -1 AND label = 1), 0), 0.0) AS recall
FROM pairs GROUP BY {group}
"""


CLASSIFICATION_METRICS_SQL = _metrics("materialization_job_id", "materialization_job_id")
CLASSIFICATION_METRICS_BY_DAY_SQL = _metrics(
    "materialization_job_id, CAST(as_of_ts AS DATE)", "materialization_job_id, CAST(as_of_ts AS DATE) AS day"
)

MISPREDICTION_REPORT_SQL = _with(_REG, """
imp AS (
  SELECT model_version, feature_name, position,
         abs(c) / (sum(abs(c)) OVER (PARTITION BY model_version) + 1e-12) AS importance
  FROM (SELECT model_version, unnest(feature_names) AS feature_name, unnest(coef) AS c,
               unnest(range(1, len(feature_names) + 1)) AS position FROM reg)),
tops AS (
  SELECT model_version, list(feature_name ORDER BY importance DESC, position) AS fl FROM imp GROUP BY 1)
""") + """
SELECT s.materialization_job_id, s.entity_id, s.as_of_ts, l.label, s.prediction,
       CASE WHEN {isn} THEN NULL ELSE s.proba_pos END AS proba_pos,
       coalesce(t.fl[1:3], []) AS top_features
FROM scored_runs s JOIN outcome_labels l USING (entity_id, as_of_ts)
LEFT JOIN tops t ON t.model_version = s.model_version
WHERE s.prediction <> -1 AND s.prediction <> l.label
""".replace("{isn}", _isnan("s.proba_pos"))

_LABELED = f"""
lab AS (
  SELECT f.entity_id, f.as_of_ts, f.rolling_mean_value_7d, f.count_clicks_7d, f.recency_seconds_since_last_click,
         f.count_events_24h, {_WARNINGS} AS warnings, l.label
  FROM feats f JOIN outcome_labels l USING (entity_id, as_of_ts))
"""
_SPLIT = """
spl AS (
  SELECT *, CASE WHEN as_of_ts < TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 'train'
                 WHEN as_of_ts < TIMESTAMPTZ '2025-03-16 00:00:00+00' THEN 'val' ELSE 'test' END AS split
  FROM lab)
"""

ATTACH_LABELS_SQL = _with(STORED_EVENTS_CTE, _GRID, _FEATURES_AT_KEYS.format(keys="grid"), _LABELED) + "SELECT * FROM lab"
TIME_SPLIT_SQL = _with(STORED_EVENTS_CTE, _GRID, _FEATURES_AT_KEYS.format(keys="grid"), _LABELED, _SPLIT) + \
    "SELECT entity_id, as_of_ts, label, split FROM spl"
SPLIT_LABEL_BALANCE_SQL = _with(STORED_EVENTS_CTE, _GRID, _FEATURES_AT_KEYS.format(keys="grid"), _LABELED, _SPLIT) + """
SELECT split, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       count(*) FILTER (WHERE label = 1) / count(*) AS positive_rate,
       CAST(count(*) FILTER (WHERE rolling_mean_value_7d IS NOT NULL AND count_clicks_7d IS NOT NULL
             AND recency_seconds_since_last_click IS NOT NULL AND count_events_24h IS NOT NULL) AS BIGINT) AS n_complete,
       min(as_of_ts) AS first_as_of_ts, max(as_of_ts) AS last_as_of_ts
FROM spl GROUP BY split
"""


def _word(x: str) -> str:
    v = f"CASE WHEN {x} IS NULL OR {_isnan(x)} THEN -9999.0 WHEN {x} = 'Infinity'::DOUBLE THEN 1.7976931348623157e308 " \
        f"WHEN {x} = '-Infinity'::DOUBLE THEN -1.7976931348623157e308 ELSE {x} END"
    return f"array_to_string(list_reverse(regexp_extract_all(hex(({v})::DOUBLE::BIT::BLOB), '..')), '')"


def _fingerprint(cols) -> str:
    return "substr(lower(sha256(unhex(" + " || ".join(_word(c) for c in cols) + "))), 1, 16)"


FEATURE_VECTOR_ID_SQL = f"""
SELECT materialization_job_id, entity_id, as_of_ts,
       {_fingerprint(['feat_' + f for f in _FEATS])} AS fingerprint,
       coalesce({_fingerprint(['feat_' + f for f in _FEATS])} = feature_vector_id, false) AS matches_stored
FROM scored_runs
"""

FEATURE_VECTORS_SQL = _with(STORED_EVENTS_CTE, _FEATURES_AT_KEYS.format(keys="decision_keys")) + f"""
SELECT k.entity_id, k.as_of_ts, {list(_FEATS)} AS feature_names,
       [f.rolling_mean_value_7d, f.count_clicks_7d, f.recency_seconds_since_last_click, f.count_events_24h] AS features,
       {_fingerprint(['f.' + c for c in _FEATS])} AS feature_vector_id
FROM decision_keys k JOIN feats f USING (entity_id, as_of_ts)
"""


def _margin(model: str, vals) -> str:
    terms = " + ".join(
        f"{model}.coef[list_position({model}.feature_names, '{f}')] * (({v}) - {model}.mean[list_position({model}.feature_names, '{f}')])"
        f" / {model}.scale[list_position({model}.feature_names, '{f}')]"
        for f, v in zip(_FEATS, vals)
    )
    return f"({model}.intercept + {terms})"


_PRODM = "pm AS (SELECT r.* FROM reg r JOIN prod USING (model_version))"

BATCH_SCORE_SQL = _with(STORED_EVENTS_CTE, _FEATURES_AT_KEYS.format(keys="decision_keys"), _REG, _PROD, _PRODM, """
b AS (SELECT k.entity_id, k.as_of_ts, f.rolling_mean_value_7d AS x1, f.count_clicks_7d AS x2,
             f.recency_seconds_since_last_click AS x3, f.count_events_24h AS x4
      FROM decision_keys k JOIN feats f USING (entity_id, as_of_ts)),
z AS (SELECT b.*, pm.model_version, """ + _margin("pm", ["x1", "x2", "x3", "x4"]) + """ AS z,
             (x1 IS NULL OR x2 IS NULL OR x3 IS NULL OR x4 IS NULL) AS miss FROM b, pm)
""") + f"""
SELECT entity_id, as_of_ts, model_version,
       CAST(CASE WHEN miss THEN -1 WHEN z > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       CASE WHEN NOT miss THEN 1.0 - 1.0 / (1.0 + exp(-z)) END AS proba_neg,
       CASE WHEN NOT miss THEN 1.0 / (1.0 + exp(-z)) END AS proba_pos,
       {_fingerprint(['x1', 'x2', 'x3', 'x4'])} AS feature_vector_id,
       x1 AS feat_rolling_mean_value_7d, x2 AS feat_count_clicks_7d,
       x3 AS feat_recency_seconds_since_last_click, x4 AS feat_count_events_24h
FROM z
"""


def _resolve(strict: bool, keys: str = "decision_keys", time_col: str = "as_of_ts", extra: str = "") -> str:
    after = "usable0 AND cts > as_of_ts" if strict else "false"
    return f"""
base AS (SELECT k.entity_id, k.{time_col} AS as_of_ts{extra}, f.rolling_mean_value_7d AS x1, f.count_clicks_7d AS x2,
                f.recency_seconds_since_last_click AS x3, f.count_events_24h AS x4
         FROM {keys} k JOIN feats f ON f.entity_id = k.entity_id AND f.as_of_ts = k.{time_col}),
j AS (SELECT b.*, o.entity_id IS NOT NULL AS found, o.feature_set_version AS cv, o.last_updated_at AS lu,
             o.as_of_ts AS cts, o.rolling_mean_value_7d AS c1, o.count_clicks_7d AS c2,
             o.recency_seconds_since_last_click AS c3, o.count_events_24h AS c4
      FROM base b LEFT JOIN online_features o ON o.entity_id = b.entity_id),
s AS (SELECT *, found AND (epoch_us({NOW}) - epoch_us(lu)) > 86400000000 AS stale,
             found AND cv = '1.0.0' AS same FROM j),
u0 AS (SELECT *, found AND NOT stale AND same AS usable0 FROM s),
u AS (SELECT *, {after} AS after, usable0 AND NOT ({after}) AS usable FROM u0),
res AS (
  SELECT *,
    CASE WHEN usable THEN coalesce(x1, c1) ELSE x1 END AS r1,
    CASE WHEN usable THEN coalesce(x2, c2) ELSE x2 END AS r2,
    CASE WHEN usable THEN coalesce(x3, c3) ELSE x3 END AS r3,
    CASE WHEN usable THEN coalesce(x4, c4) ELSE x4 END AS r4
  FROM u),
fin AS (
  SELECT *,
    CASE WHEN usable THEN list_filter([
      CASE WHEN x1 IS NULL AND c1 IS NOT NULL THEN 'rolling_mean_value_7d' END,
      CASE WHEN x2 IS NULL AND c2 IS NOT NULL THEN 'count_clicks_7d' END,
      CASE WHEN x3 IS NULL AND c3 IS NOT NULL THEN 'recency_seconds_since_last_click' END,
      CASE WHEN x4 IS NULL AND c4 IS NOT NULL THEN 'count_events_24h' END], lambda x: x IS NOT NULL)
    ELSE []::VARCHAR[] END AS used_online_keys,
    NOT usable AS recomputed_full,
    list_filter([
      CASE WHEN x1 IS NULL THEN 'no_interactions_in_7d_window' END,
      CASE WHEN x3 IS NULL THEN 'no_click_history' END,
      CASE WHEN after THEN 'online_row_after_decision_time' END,
      CASE WHEN NOT after AND found AND stale THEN 'stale_online_projection' END,
      CASE WHEN NOT after AND found AND NOT same THEN 'online_feature_set_version_mismatch' END,
      CASE WHEN usable AND (r1 IS NULL OR r2 IS NULL OR r3 IS NULL OR r4 IS NULL) THEN 'partial_feature_vector' END
    ], lambda x: x IS NOT NULL) AS warnings
  FROM res)
"""


def _resolve_sql(strict: bool) -> str:
    return _with(STORED_EVENTS_CTE, _FEATURES_AT_KEYS.format(keys="decision_keys"), _resolve(strict)) + """
SELECT entity_id, as_of_ts, r1 AS rolling_mean_value_7d, r2 AS count_clicks_7d,
       r3 AS recency_seconds_since_last_click, r4 AS count_events_24h, used_online_keys, recomputed_full, warnings
FROM fin
"""


RESOLVE_FEATURES_SQL = _resolve_sql(False)
RESOLVE_FEATURES_STRICT_SQL = _resolve_sql(True)

SERVING_PATH_SCORE_SQL = _with(
    STORED_EVENTS_CTE, _FEATURES_AT_KEYS.format(keys="decision_keys"), _resolve(False), _REG, _PROD, _PRODM
) + f"""
SELECT entity_id, as_of_ts,
  CAST(CASE WHEN r1 IS NULL OR r2 IS NULL OR r3 IS NULL OR r4 IS NULL THEN -1
            WHEN {_margin('pm', ['r1', 'r2', 'r3', 'r4'])} > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction_online,
  CASE WHEN NOT (r1 IS NULL OR r2 IS NULL OR r3 IS NULL OR r4 IS NULL)
       THEN 1.0 / (1.0 + exp(-{_margin('pm', ['r1', 'r2', 'r3', 'r4'])})) END AS proba_pos_online,
  r1 AS feat_rolling_mean_value_7d, r2 AS feat_count_clicks_7d,
  r3 AS feat_recency_seconds_since_last_click, r4 AS feat_count_events_24h
FROM fin, pm
"""

_REQ_KEYS = "rk AS (SELECT DISTINCT entity_id, decision_time AS as_of_ts FROM score_requests)"


def _ov(f: str, cur: str) -> str:
    m = f"list_filter(coalesce(feature_overrides, []), lambda x: x.name = '{f}')"
    return f"CASE WHEN len({m}) > 0 THEN {m}[-1].value ELSE {cur} END"


def _ov_hit(f: str) -> str:
    return f"CASE WHEN len(list_filter(coalesce(feature_overrides, []), lambda x: x.name = '{f}')) > 0 THEN '{f}' END"


_OVERRIDDEN = """
ov AS (
  SELECT request_id, resolved_model, route_status, warnings, mfv,
    {o1} AS v1, {o2} AS v2, {o3} AS v3, {o4} AS v4,
    list_filter([{h1}, {h2}, {h3}, {h4}], lambda x: x IS NOT NULL) AS overridden, feature_names, mean, scale, coef, intercept
  FROM fin)
""".format(
    o1=_ov(_FEATS[0], "r1"), o2=_ov(_FEATS[1], "r2"), o3=_ov(_FEATS[2], "r3"), o4=_ov(_FEATS[3], "r4"),
    h1=_ov_hit(_FEATS[0]), h2=_ov_hit(_FEATS[1]), h3=_ov_hit(_FEATS[2]), h4=_ov_hit(_FEATS[3]),
)

_ROUTED = """
routed AS (
  SELECT q.*, r.feature_set_version AS mfv, r.feature_names, r.mean, r.scale, r.coef, r.intercept,
    CASE WHEN q.resolved_model IS NULL THEN 'no_model'
         WHEN r.model_version IS NULL THEN 'unknown_model'
         WHEN r.feature_set_version <> '1.0.0' THEN 'version_mismatch'
         ELSE 'ok' END AS route_status
  FROM (SELECT *, coalesce(nullif(model_version, ''), (SELECT model_version FROM prod)) AS resolved_model
        FROM score_requests) q
  LEFT JOIN reg r ON r.model_version = q.resolved_model)
"""

_REQ_BASE = (
    STORED_EVENTS_CTE, _REQ_KEYS, _FEATURES_AT_KEYS.format(keys="rk"), _REG, _PROD, _ROUTED,
    _resolve(False, keys="routed", time_col="decision_time",
             extra=", k.request_id, k.feature_overrides, k.resolved_model, k.route_status, k.mfv, k.feature_names, "
                   "k.mean, k.scale, k.coef, k.intercept"),
    _OVERRIDDEN,
)

APPLY_OVERRIDES_SQL = _with(*_REQ_BASE) + """
SELECT request_id, v1 AS rolling_mean_value_7d, v2 AS count_clicks_7d, v3 AS recency_seconds_since_last_click,
       v4 AS count_events_24h, overridden FROM ov
"""

SCORE_REQUESTS_SQL = _with(*_REQ_BASE, f"""
st AS (SELECT *, CASE WHEN route_status <> 'ok' THEN route_status
                      WHEN v1 IS NULL OR v2 IS NULL OR v3 IS NULL OR v4 IS NULL THEN 'missing_features'
                      ELSE 'ok' END AS status,
              {_margin('ov', ['v1', 'v2', 'v3', 'v4'])} AS z
       FROM ov)
""") + f"""
SELECT request_id, status, resolved_model AS model_version, '1.0.0' AS feature_set_version,
  CAST(CASE WHEN status = 'ok' THEN CASE WHEN z > 0 THEN 1 ELSE 0 END END AS INTEGER) AS prediction,
  CASE WHEN status = 'ok' THEN [1.0 - 1.0 / (1.0 + exp(-z)), 1.0 / (1.0 + exp(-z))] END AS probabilities,
  CASE WHEN status IN ('ok', 'missing_features') THEN {_fingerprint(['v1', 'v2', 'v3', 'v4'])} END AS feature_vector_id,
  CASE WHEN route_status = 'ok' THEN warnings END AS warnings
FROM st
"""

EVALUATE_MODEL_SQL = _with(STORED_EVENTS_CTE, _GRID, _FEATURES_AT_KEYS.format(keys="grid"), _LABELED, _SPLIT,
                           _REG, _PROD, _PRODM, f"""
sc AS (
  SELECT split, label,
    CASE WHEN {_margin('pm', [
        "coalesce(rolling_mean_value_7d, pm.mean[list_position(pm.feature_names, 'rolling_mean_value_7d')])",
        "coalesce(count_clicks_7d, pm.mean[list_position(pm.feature_names, 'count_clicks_7d')])",
        "coalesce(recency_seconds_since_last_click, pm.mean[list_position(pm.feature_names, 'recency_seconds_since_last_click')])",
        "coalesce(count_events_24h, pm.mean[list_position(pm.feature_names, 'count_events_24h')])",
    ])} > 0 THEN 1 ELSE 0 END AS pred
  FROM spl, pm)
""") + """
SELECT split, CAST(count(*) AS BIGINT) AS n,
  coalesce(count(*) FILTER (WHERE pred = label) / nullif(count(*), 0), 0.0) AS accuracy,
  coalesce(count(*) FILTER (WHERE pred = 1 AND label = 1) / nullif(count(*) FILTER (WHERE pred = 1), 0), 0.0) AS precision,
  coalesce(count(*) FILTER (WHERE pred = 1 AND label = 1) / nullif(count(*) FILTER (WHERE label = 1), 0), 0.0) AS recall
FROM sc GROUP BY split
"""

_DRIFT_LONG = """
long AS (
  SELECT materialization_job_id AS run, f.name AS feature, f.v AS value
  FROM scored_runs,
       unnest([{'name': 'rolling_mean_value_7d', 'v': feat_rolling_mean_value_7d},
               {'name': 'count_clicks_7d', 'v': feat_count_clicks_7d},
               {'name': 'recency_seconds_since_last_click', 'v': feat_recency_seconds_since_last_click},
               {'name': 'count_events_24h', 'v': feat_count_events_24h}]) AS t(f)
  WHERE materialization_job_id IN ('run-2025-02-01-a1f3', 'run-2025-03-01-9c2e')
    AND f.v IS NOT NULL AND NOT (CAST(f.v AS VARCHAR) IN ('nan', '-nan')))
"""

KS_STATISTIC_SQL = _with(_DRIFT_LONG, """
n AS (SELECT feature, count(*) FILTER (WHERE run = 'run-2025-02-01-a1f3') AS na,
             count(*) FILTER (WHERE run = 'run-2025-03-01-9c2e') AS nb FROM long GROUP BY 1),
c AS (SELECT feature, value, count(*) FILTER (WHERE run = 'run-2025-02-01-a1f3') AS ca,
             count(*) FILTER (WHERE run = 'run-2025-03-01-9c2e') AS cb FROM long GROUP BY 1, 2),
cum AS (SELECT feature, sum(ca) OVER w AS sa, sum(cb) OVER w AS sb FROM c
        WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
names AS (SELECT unnest(['rolling_mean_value_7d', 'count_clicks_7d', 'recency_seconds_since_last_click',
                         'count_events_24h']) AS feature)
""") + """
SELECT names.feature, CASE WHEN n.na > 0 AND n.nb > 0 THEN max(abs(sa / n.na - sb / n.nb)) END AS ks
FROM names LEFT JOIN n USING (feature) LEFT JOIN cum USING (feature)
GROUP BY names.feature, n.na, n.nb
"""

PREDICTION_SHIFT_SQL = """
WITH v AS (
  SELECT materialization_job_id = 'run-2025-03-01-9c2e' AS cur, proba_pos AS p FROM scored_runs
  WHERE materialization_job_id IN ('run-2025-02-01-a1f3', 'run-2025-03-01-9c2e')
    AND proba_pos IS NOT NULL AND NOT (CAST(proba_pos AS VARCHAR) IN ('nan', '-nan'))),
rng AS (SELECT min(p) AS lo, CASE WHEN max(p) > min(p) THEN max(p) ELSE min(p) + 1.0 END AS hi,
               count(*) FILTER (WHERE NOT cur) AS nr, count(*) FILTER (WHERE cur) AS nc,
               avg(p) FILTER (WHERE NOT cur) AS mr, avg(p) FILTER (WHERE cur) AS mc FROM v),
edges AS (SELECT i, CASE WHEN i = 20 THEN hi ELSE lo + i * ((hi - lo) / 20) END AS e FROM rng, range(0, 21) t(i)),
eds AS (SELECT list(e ORDER BY i) AS el FROM edges),
b AS (SELECT least(len(list_filter(el, lambda x: x <= p)) - 1, 19) AS bin, cur FROM v, eds),
cnt AS (SELECT bin, count(*) FILTER (WHERE NOT cur) AS cr, count(*) FILTER (WHERE cur) AS cc FROM b GROUP BY bin),
w AS (SELECT bin, el[bin + 2] - el[bin + 1] AS width FROM cnt, eds)
SELECT 0.5 * sum(abs(cr / nr / width - cc / nc / width)) AS total_variation_approx,
       0.5 * sum(abs(cr / nr - cc / nc)) AS total_variation,
       any_value(mr) AS mean_reference, any_value(mc) AS mean_current
FROM cnt JOIN w USING (bin), rng
"""

_RAW_ORACLES: dict[str, str] = {
    "point_in_time_features": POINT_IN_TIME_FEATURES_SQL,
    "daily_feature_grid": DAILY_FEATURE_GRID_SQL,
    "event_reject_summary": EVENT_REJECT_SUMMARY_SQL,
    "distinct_entities": DISTINCT_ENTITIES_SQL,
    "dedupe_events": DEDUPE_EVENTS_SQL,
    "payload_value": PAYLOAD_VALUE_SQL,
    "events_in_window": EVENTS_IN_WINDOW_SQL,
    "entity_time_grid": ENTITY_TIME_GRID_SQL,
    "rolling_mean_7d": ROLLING_MEAN_7D_SQL,
    "rolling_count_by_type": ROLLING_COUNT_BY_TYPE_SQL,
    "rolling_count_all": ROLLING_COUNT_ALL_SQL,
    "click_recency": CLICK_RECENCY_SQL,
    "latest_features": LATEST_FEATURES_SQL,
    "lookup_latest": LOOKUP_LATEST_SQL,
    "online_cache_staleness": ONLINE_CACHE_STALENESS_SQL,
    "production_model": PRODUCTION_MODEL_SQL,
    "register_models": REGISTER_MODELS_SQL,
    "feature_importance": FEATURE_IMPORTANCE_SQL,
    "route_models": ROUTE_MODELS_SQL,
    "consistency_diff": CONSISTENCY_DIFF_SQL,
    "consistency_report": CONSISTENCY_REPORT_SQL,
    "divergent_sample": DIVERGENT_SAMPLE_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "classification_metrics_by_day": CLASSIFICATION_METRICS_BY_DAY_SQL,
    "misprediction_report": MISPREDICTION_REPORT_SQL,
    "attach_labels": ATTACH_LABELS_SQL,
    "time_split": TIME_SPLIT_SQL,
    "split_label_balance": SPLIT_LABEL_BALANCE_SQL,
    "feature_vector_id": FEATURE_VECTOR_ID_SQL,
    "feature_vectors": FEATURE_VECTORS_SQL,
    "batch_score": BATCH_SCORE_SQL,
    "resolve_features": RESOLVE_FEATURES_SQL,
    "resolve_features_strict": RESOLVE_FEATURES_STRICT_SQL,
    "serving_path_score": SERVING_PATH_SCORE_SQL,
    "apply_overrides": APPLY_OVERRIDES_SQL,
    "score_requests": SCORE_REQUESTS_SQL,
    "evaluate_model": EVALUATE_MODEL_SQL,
    "ks_statistic": KS_STATISTIC_SQL,
    "prediction_shift": PREDICTION_SHIFT_SQL,
}

ORACLES: dict[str, str] = {name: _exact_mean(sql) for name, sql in _RAW_ORACLES.items()}
