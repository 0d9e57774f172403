"""Versioned tables on plain Parquet: offline snapshots, scoring runs, the online
feature cache, the metrics log, and the model and promotion tables.

Each job writes its data into a folder of its own and appends a small run record
afterwards, so readers never see a partial job and no folder is overwritten while
it may be read. Run records are a few rows per job, so they may be read on the
driver.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofeat.session import join_path
from chronofeat.sources import fs
from chronofeat.sources.tables import MODEL_PROMOTION_SCHEMA, ONLINE_FEATURE_SCHEMA


def new_job_id(prefix: str = "job") -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class JobExistsError(FileExistsError):
    pass


class UnknownJobError(LookupError):
    pass


class RunTable:
    """Immutable per-job datasets plus an append-only table of run records."""

    def __init__(self, spark: SparkSession, root: str, record_schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.data_dir = join_path(self.root, "data")
        self.runs_dir = join_path(self.root, "_runs")
        self.record_schema = record_schema

    def job_path(self, job_id: str) -> str:
        return join_path(self.data_dir, f"materialization_job_id={job_id}")

    def runs(self) -> DataFrame:
        if not fs.has_data(self.spark, self.runs_dir):
            return self.spark.createDataFrame([], self.record_schema)
        return self.spark.read.schema(self.record_schema).parquet(self.runs_dir)

    def exists(self, job_id: str) -> bool:
        if fs.exists(self.spark, self.job_path(job_id)):
            return True
        return self.runs().where(F.col("materialization_job_id") == job_id).limit(1).count() > 0

    def latest_job(self) -> str:
        rows = self.runs().orderBy(F.col("created_at").desc(), F.col("materialization_job_id").desc()).limit(1).collect()
        if not rows:
            raise UnknownJobError("no runs recorded")
        return rows[0]["materialization_job_id"]

    def read(self, job_id: str | None, schema: T.StructType | None = None) -> DataFrame:
        job = self.latest_job() if job_id is None else job_id
        recorded = self.runs().where(F.col("materialization_job_id") == job).limit(1).count() > 0
        if not recorded:
            raise UnknownJobError(f"unknown job {job!r}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.job_path(job)).withColumn("materialization_job_id", F.lit(job))


SNAPSHOT_RUN_SCHEMA = (
    "materialization_job_id string, feature_set_id string, feature_set_version string, "
    "manifest_hash string, created_at timestamp, row_count bigint"
)
PREDICTION_RUN_SCHEMA = (
    "materialization_job_id string, model_version string, feature_set_version string, "
    "row_count bigint, created_at timestamp"
)


class OfflineStore(RunTable):
    """Offline feature snapshots, one immutable folder per materialisation job."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, SNAPSHOT_RUN_SCHEMA)

    def write_snapshot(self, rows: DataFrame, job_id: str, feature_set, created_at: datetime | None = None) -> int:
        data = rows.drop("materialization_job_id")
        n = None
        if self.exists(job_id):
            raise JobExistsError(f"job {job_id!r} already exists")
        data.write.mode("errorifexists").parquet(self.job_path(job_id))
        n = self.spark.read.parquet(self.job_path(job_id)).count()
        rec = {
            "materialization_job_id": job_id,
            "feature_set_id": feature_set.feature_set_id,
            "feature_set_version": feature_set.version,
            "manifest_hash": feature_set.manifest_hash(),
            "created_at": created_at or datetime.now(timezone.utc),
            "row_count": n,
        }
        self.spark.createDataFrame([rec], self.record_schema).coalesce(1).write.mode("append").parquet(self.runs_dir)
        return n


class PredictionStore(RunTable):
    """Stored batch-scoring runs, one immutable folder per job."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, PREDICTION_RUN_SCHEMA)

    def write_run(self, rows: DataFrame, job_id: str, model_version: str, feature_set_version: str,
                  created_at: datetime | None = None) -> int:
        if self.exists(job_id):
            raise JobExistsError(f"job {job_id!r} already exists")
        rows.drop("materialization_job_id").write.mode("errorifexists").parquet(self.job_path(job_id))
        n = self.spark.read.parquet(self.job_path(job_id)).count()
        rec = {
            "materialization_job_id": job_id,
            "model_version": model_version,
            "feature_set_version": feature_set_version,
            "row_count": n,
            "created_at": created_at or datetime.now(timezone.utc),
        }
        self.spark.createDataFrame([rec], self.record_schema).coalesce(1).write.mode("append").parquet(self.runs_dir)
        return n


ONLINE_VERSION_SCHEMA = "version bigint, published_at timestamp, row_count bigint"


class OnlineStore:
    """Latest feature row per entity, published as numbered immutable versions.

    An upsert writes a complete new version next to the current one and then
    appends its publication record, so readers switch atomically and the version
    being read is never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions_dir = join_path(self.root, "versions")
        self.published_dir = join_path(self.root, "_published")

    def _published(self) -> DataFrame:
        if not fs.has_data(self.spark, self.published_dir):
            return self.spark.createDataFrame([], ONLINE_VERSION_SCHEMA)
        return self.spark.read.schema(ONLINE_VERSION_SCHEMA).parquet(self.published_dir)

    def current_version(self) -> int | None:
        rows = self._published().agg(F.max("version").alias("v")).collect()
        v = rows[0]["v"] if rows else None
        return None if v is None else int(v)

    def read(self, version: int | None = None) -> DataFrame:
        """The current cache, or an earlier version of it; version 0 is what it started with."""
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], ONLINE_FEATURE_SCHEMA)
        return self.spark.read.schema(ONLINE_FEATURE_SCHEMA).parquet(join_path(self.versions_dir, f"v={v}"))

    def publish(self, table: DataFrame) -> int:
        """Write ``table`` as the next version and publish it."""
        cur = self.current_version()
        nxt = 0 if cur is None else cur + 1
        path = join_path(self.versions_dir, f"v={nxt}")
        table.select(*ONLINE_FEATURE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
        n = self.spark.read.parquet(path).count()
        rec = self.spark.createDataFrame([(nxt, datetime.now(timezone.utc), n)], ONLINE_VERSION_SCHEMA)
        rec.coalesce(1).write.mode("append").parquet(self.published_dir)
        return nxt


def upsert_latest(current: DataFrame, latest: DataFrame, now: datetime, feature_names, feature_set_version: str) -> DataFrame:
    """The cache after replacing the whole row of every entity in ``latest``.

    ``latest`` carries entity_id, as_of_ts and the declared features (others are
    not stored); each replaced row is stamped with ``now``. Entities absent from
    ``latest`` keep their cached row unchanged.
    """
    new_rows = latest.select(
        "entity_id",
        F.lit(feature_set_version).alias("feature_set_version"),
        F.lit(now).cast("timestamp").alias("last_updated_at"),
        "as_of_ts",
        *[F.col(n).cast("double").alias(n) for n in feature_names],
    )
    kept = current.select(*ONLINE_FEATURE_SCHEMA.fieldNames()).join(new_rows.select("entity_id"), "entity_id", "left_anti")
    return kept.unionByName(new_rows.select(*ONLINE_FEATURE_SCHEMA.fieldNames()))


METRICS_BASE_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("n", T.LongType()),
        T.StructField("n_unscored", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


class MetricsLog:
    """Append-only JSON-lines log of metric records; fields may vary by record."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, records: DataFrame, logged_at: datetime) -> None:
        records.withColumn("logged_at", F.date_format(F.lit(logged_at).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")) \
            .write.mode("append").json(self.root)

    def read_all(self) -> DataFrame:
        if not fs.has_data(self.spark, self.root):
            return self.spark.createDataFrame([], METRICS_BASE_SCHEMA)
        df = self.spark.read.option("primitivesAsString", "false").json(self.root)
        if not df.columns:  # only empty loads so far
            return self.spark.createDataFrame([], METRICS_BASE_SCHEMA)
        if "logged_at" in df.columns:
            df = df.withColumn("logged_at", F.to_timestamp("logged_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
        return df


FEATURE_SET_SCHEMA = "feature_set_id string, feature_set_version string, definition_hash string, definitions string, recorded_at timestamp"


class FeatureSetStore:
    """The recorded feature sets; definitions never change under an id and version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        if not fs.has_data(self.spark, self.root):
            return self.spark.createDataFrame([], FEATURE_SET_SCHEMA)
        return self.spark.read.schema(FEATURE_SET_SCHEMA).parquet(self.root)

    def record(self, feature_set) -> None:
        """Record ``feature_set``; once recorded, the same definitions add nothing and others are refused."""
        same = (F.col("feature_set_id") == feature_set.feature_set_id) & (F.col("feature_set_version") == feature_set.version)
        known = self.read().where(same).first()
        if known is None:
            rec = (feature_set.feature_set_id, feature_set.version, feature_set.manifest_hash(), feature_set.definitions(), datetime.now(timezone.utc))
            self.spark.createDataFrame([rec], FEATURE_SET_SCHEMA).coalesce(1).write.mode("append").parquet(self.root)
        elif known["definition_hash"] != feature_set.manifest_hash():
            raise ValueError(f"{feature_set.feature_set_id} {feature_set.version} is recorded with other definitions; use a new version")


MODEL_TABLE_SCHEMA = (
    "model_version string, feature_set_id string, feature_set_version string, training_dataset_version string, "
    "feature_names array<string>, mean array<double>, scale array<double>, coef array<double>, intercept double, "
    "trained_at timestamp, metrics map<string,double>, feature_importance map<string,double>, settings map<string,double>"
)


class ModelStore:
    """The model table (one row per registration) and the promotion history."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.models_dir = join_path(self.root, "models")
        self.promotions_dir = join_path(self.root, "promotions")

    def models(self) -> DataFrame:
        if not fs.has_data(self.spark, self.models_dir):
            return self.spark.createDataFrame([], MODEL_TABLE_SCHEMA)
        return self.spark.read.schema(MODEL_TABLE_SCHEMA).parquet(self.models_dir)

    def promotions(self) -> DataFrame:
        if not fs.has_data(self.spark, self.promotions_dir):
            return self.spark.createDataFrame([], MODEL_PROMOTION_SCHEMA)
        return self.spark.read.schema(MODEL_PROMOTION_SCHEMA).parquet(self.promotions_dir)

    def register(self, model_row: DataFrame) -> None:
        """Append a model row; registering an existing version again adds nothing."""
        versions = [r["model_version"] for r in model_row.select("model_version").collect()]
        existing = self.models().where(F.col("model_version").isin(versions)).limit(1).count() > 0
        if not existing:
            model_row.coalesce(1).write.mode("append").parquet(self.models_dir)

    def adopt(self, registry: DataFrame, promotions: DataFrame) -> None:
        """Start an empty store with the models and promotions of another."""
        registry.write.mode("errorifexists").parquet(self.models_dir)
        promotions.write.mode("errorifexists").parquet(self.promotions_dir)

    def promote(self, model_version: str, promoted_at: datetime) -> None:
        rec = self.spark.createDataFrame([(model_version, promoted_at)], MODEL_PROMOTION_SCHEMA)
        rec.coalesce(1).write.mode("append").parquet(self.promotions_dir)

    def promote_next(self, model_version: str) -> None:
        """Promote a version now, or just after the latest promotion if that is dated later."""
        after = self.promotions().agg((F.max("promoted_at") + F.expr("interval 1 microsecond")).alias("t")).select(F.unix_micros("t")).first()[0]
        now = datetime.now(timezone.utc)
        self.promote(model_version, now if after is None else max(now, datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=after)))
