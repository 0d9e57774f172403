"""Declared schemas of the workload's input tables and a reader for them.

Reading with a declared schema (instead of inferring it) keeps column types stable
for empty inputs and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

DECISION_KEY_SCHEMA = T.StructType(
    [T.StructField("entity_id", T.StringType()), T.StructField("as_of_ts", T.TimestampType())]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("as_of_ts", T.TimestampType()),
        T.StructField("label", T.IntegerType()),
    ]
)

OVERRIDE_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
)

SCORE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("decision_time", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("feature_overrides", OVERRIDE_TYPE),
    ]
)

MODEL_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("feature_set_id", T.StringType()),
        T.StructField("feature_set_version", T.StringType()),
        T.StructField("training_dataset_version", T.StringType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

MODEL_PROMOTION_SCHEMA = T.StructType(
    [T.StructField("model_version", T.StringType()), T.StructField("promoted_at", T.TimestampType())]
)

ONLINE_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("feature_set_version", T.StringType()),
        T.StructField("last_updated_at", T.TimestampType()),
        T.StructField("as_of_ts", T.TimestampType()),
        T.StructField("rolling_mean_value_7d", T.DoubleType()),
        T.StructField("count_clicks_7d", T.DoubleType()),
        T.StructField("recency_seconds_since_last_click", T.DoubleType()),
        T.StructField("count_events_24h", T.DoubleType()),
    ]
)

SCORED_RUN_SCHEMA = T.StructType(
    [
        T.StructField("materialization_job_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("as_of_ts", T.TimestampType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("proba_neg", T.DoubleType()),
        T.StructField("proba_pos", T.DoubleType()),
        T.StructField("feature_vector_id", T.StringType()),
        T.StructField("feat_rolling_mean_value_7d", T.DoubleType()),
        T.StructField("feat_count_clicks_7d", T.DoubleType()),
        T.StructField("feat_recency_seconds_since_last_click", T.DoubleType()),
        T.StructField("feat_count_events_24h", T.DoubleType()),
    ]
)

SCHEMAS = {
    "entity_events": RAW_EVENT_SCHEMA,
    "decision_keys": DECISION_KEY_SCHEMA,
    "outcome_labels": LABEL_SCHEMA,
    "score_requests": SCORE_REQUEST_SCHEMA,
    "model_registry": MODEL_REGISTRY_SCHEMA,
    "model_promotions": MODEL_PROMOTION_SCHEMA,
    "online_features": ONLINE_FEATURE_SCHEMA,
    "scored_runs": SCORED_RUN_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one input table under data_dir with its declared schema.

    A table stored as a few large row groups scans in fewer tasks than the cluster
    has cores; such a scan is spread round-robin over the session's default
    parallelism so the per-row work after it (JSON parsing, validation) runs on
    every core. Inputs that already split into enough partitions are left as is.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
