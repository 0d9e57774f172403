"""Event validation, normalisation and deduplication.

Every function maps DataFrames to DataFrames; nothing here performs I/O.
Validation is a projection (no shuffle). Deduplication is one aggregation keyed on
``event_id`` whose ordering struct is reduced with ``min``, one row after the other, so
no id's copies are ever held together.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.functions import payload as P
from chronofeat.functions.timeutil import micros_of, ts_lit, utc_date

RAW_COLUMNS = ["event_id", "entity_id", "event_type", "occurred_at", "ingested_at", "payload"]

REJECT_REASONS = (
    "missing_event_id",
    "missing_entity_id",
    "missing_event_type",
    "missing_occurred_at",
    "missing_ingested_at",
    "bad_payload",
    "bad_value",
)

NORMALIZED_COLUMNS = [
    "event_id",
    "entity_id",
    "event_type",
    "occurred_at",
    "ingested_at",
    "payload_json",
    "value",
    "reject_reason",
]

QUARANTINE_ROWS_TYPE = (
    "array<struct<event_id:string,entity_id:string,event_type:string,occurred_at:timestamp,"
    "ingested_at:timestamp,payload:string,reject_reason:string>>"
)

STORED_COLUMNS = [
    "event_id",
    "entity_id",
    "event_type",
    "occurred_at",
    "ingested_at",
    "payload_json",
    "value",
    "event_date",
]


def _with_validation(raw: DataFrame) -> DataFrame:
    """Raw columns plus payload_json, value and reject_reason (first failing rule)."""
    trimmed = raw.select(*RAW_COLUMNS, P.trimmed(F.col("payload")).alias("_tp"))
    # The parser stops after the first value. In a list, followed by a checksum, a payload
    # with more text after its value is no valid list or hides the checksum.
    mark = F.xxhash64("_tp")
    listed = trimmed.select(
        "*", F.try_parse_json(F.concat(F.lit("["), F.col("_tp"), F.lit(","), mark.cast("string"), F.lit("]"))).alias("_l")
    )
    whole = F.try_variant_get("_l", "$[1]", "bigint") == mark
    parsed = listed.select("*", F.when(whole, F.try_variant_get("_l", "$[0]", "variant")).alias("_v")).drop("_l")
    v = F.col("_v")
    typed = parsed.select("*", P.value_type(v).alias("_type"), F.to_json(v).alias("_written"))
    staged = typed.select(
        "*",
        (F.col("_tp").isNull() | (F.col("_tp") == F.lit(""))).alias("_blank"),
        (v.isNotNull() & F.col("_tp").startswith("{")).alias("_obj"),
        P.kind_of_type(F.col("_type")).alias("_kind"),
    )
    reason = (
        F.when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("entity_id").isNull(), F.lit("missing_entity_id"))
        .when(F.col("event_type").isNull(), F.lit("missing_event_type"))
        .when(F.col("occurred_at").isNull(), F.lit("missing_occurred_at"))
        .when(F.col("ingested_at").isNull(), F.lit("missing_ingested_at"))
        .when(F.col("_blank"), F.lit(None).cast("string"))
        .when(~F.col("_obj"), F.lit("bad_payload"))
        .when(~P.value_is_valid(v, F.col("_kind")), F.lit("bad_value"))
    )
    value = F.when(F.col("_blank"), F.lit(0.0)).otherwise(P.value_double(v, F.col("_kind")))
    return staged.select(
        *RAW_COLUMNS,
        P.canonical_json(F.col("payload"), F.col("_written")).alias("_payload_json"),
        value.alias("_value"),
        F.when(F.col("_blank"), F.lit(False)).otherwise(P.has_value(F.col("_kind"))).alias("has_value"),
        reason.alias("reject_reason"),
    )


def normalize_events(raw: DataFrame) -> DataFrame:
    """One row per raw row: validated, times unchanged, payload as key-sorted JSON.

    ``payload_json`` and ``value`` are NULL on rejected rows.
    """
    return normalized_view(_with_validation(raw))


def normalized_view(df: DataFrame) -> DataFrame:
    """The normalize_events columns of an already validated frame."""
    ok = F.col("reject_reason").isNull()
    return df.select(
        "event_id",
        "entity_id",
        "event_type",
        "occurred_at",
        "ingested_at",
        F.when(ok, F.col("_payload_json")).alias("payload_json"),
        F.when(ok, F.col("_value")).alias("value"),
        "reject_reason",
    )


def quarantined_events(raw: DataFrame) -> DataFrame:
    """Rejected raw rows, unchanged, with the reason; repeats kept.

    Rows are selected with a generator (an empty array for accepted rows) rather
    than a filter: a filter on the reason would be pushed below the projection and
    re-run the JSON parse once per reference to the parsed payload.
    """
    df = _with_validation(raw)
    cols = [*RAW_COLUMNS, "reject_reason"]
    picked = F.when(F.col("reject_reason").isNotNull(), F.array(F.struct(*cols))).otherwise(
        F.array().cast(QUARANTINE_ROWS_TYPE)
    )
    return df.select(F.explode(picked).alias("_q")).select("_q.*")


def event_reject_summary(raw: DataFrame) -> DataFrame:
    """Raw row counts per validation outcome ('accepted' for valid rows).

    Two-level aggregation: (outcome, event_id) counts first, combined map-side,
    then one row per outcome, so no outcome's ids are gathered in one task.
    """
    df = _with_validation(raw)
    per_id = df.groupBy(F.coalesce("reject_reason", F.lit("accepted")).alias("reject_reason"), "event_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_id.groupBy("reject_reason").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count("event_id").cast("bigint").alias("distinct_event_ids"),
    )


def _store_rank(df: DataFrame) -> Column:
    """Ordering that picks the stored copy of an event id: earliest ingestion, then
    earliest occurrence, then smallest normalised payload, then the rest."""
    return F.struct(
        F.col("ingested_at"),
        F.col("occurred_at"),
        F.col("payload_json"),
        F.col("event_type"),
        F.col("entity_id"),
        F.col("value"),
    )


def dedupe_by_rank(normalized: DataFrame) -> DataFrame:
    """One row per event_id among the valid rows of ``normalized``: the first by the
    store ordering. Rejected rows are skipped inside the aggregate (the minimum
    ignores NULLs), so no filter on the validation result is pushed below the
    JSON parse."""
    ok = F.col("reject_reason").isNull() if "reject_reason" in normalized.columns else F.lit(True)
    best = normalized.groupBy("event_id").agg(F.min(F.when(ok, _store_rank(normalized))).alias("_r"))
    return best.where(F.col("_r").isNotNull()).select(
        "event_id",
        F.col("_r.entity_id").alias("entity_id"),
        F.col("_r.event_type").alias("event_type"),
        F.col("_r.occurred_at").alias("occurred_at"),
        F.col("_r.ingested_at").alias("ingested_at"),
        F.col("_r.payload_json").alias("payload_json"),
        F.col("_r.value").alias("value"),
        utc_date(F.col("_r.occurred_at")).alias("event_date"),
    )


def stored_events(raw: DataFrame) -> DataFrame:
    """The rows an event store holds after loading ``raw`` into an empty store:
    validated, rejects removed, one row per event id.

    Raw rows are dealt out by event id first. So they are shuffled and sorted once, and
    validated in tasks of even size however few and large the input's files are. Rows
    without an id are rejects, and would all meet in one task.
    """
    dealt = raw.select(*RAW_COLUMNS).where(F.col("event_id").isNotNull()).repartition("event_id")
    return dedupe_by_rank(normalize_events(dealt))


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per event_id over all raw rows, valid or not, with the copy count.

    The kept copy has the earliest ingested_at, then occurred_at, then smallest
    payload text, event_type and entity_id; NULLs sort last at every step.
    """

    rank = F.struct(
        F.col("ingested_at").isNull().alias("k0"),
        F.col("ingested_at").alias("ingested_at"),
        F.col("occurred_at").isNull().alias("k1"),
        F.col("occurred_at").alias("occurred_at"),
        F.col("payload").isNull().alias("k2"),
        F.col("payload").alias("payload"),
        F.col("event_type").isNull().alias("k3"),
        F.col("event_type").alias("event_type"),
        F.col("entity_id").isNull().alias("k4"),
        F.col("entity_id").alias("entity_id"),
    )
    best = raw.groupBy("event_id").agg(F.min(rank).alias("_r"), F.count(F.lit(1)).alias("copies"))
    return best.select(
        "event_id",
        F.col("_r.entity_id").alias("entity_id"),
        F.col("_r.event_type").alias("event_type"),
        F.col("_r.occurred_at").alias("occurred_at"),
        F.col("_r.ingested_at").alias("ingested_at"),
        F.col("_r.payload").alias("payload"),
        "copies",
    )


def payload_value(stored: DataFrame) -> DataFrame:
    """Numeric payload value of every stored event, and whether the key held one."""
    parsed = F.try_parse_json(F.col("payload_json"))
    kind = P.value_kind(parsed)
    return stored.select(
        "event_id",
        "event_type",
        P.value_double(parsed, kind).alias("value"),
        P.has_value(kind).alias("has_value"),
    )


def distinct_entities(stored: DataFrame) -> DataFrame:
    """Entities with at least one stored event, their event count and time span."""
    return stored.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("occurred_at").alias("first_occurred_at"),
        F.max("occurred_at").alias("last_occurred_at"),
    )


def entity_history_up_to(stored: DataFrame, as_of: str | datetime) -> DataFrame:
    """Every entity's stored events with occurred_at <= as_of, numbered from 1 in
    order of (occurred_at, event_id). Ingestion time plays no part."""
    from chronofeat.operators.pit import sequence_within_entity

    upto = stored.where(F.col("occurred_at") <= ts_lit(as_of)).select(
        "entity_id", "event_id", "event_type", "occurred_at", "payload_json"
    )
    numbered = sequence_within_entity(upto, ["occurred_at", "event_id"])
    return numbered.select("entity_id", "seq", "event_id", "event_type", "occurred_at", "payload_json")


def events_in_window(
    stored: DataFrame,
    as_of: str | datetime,
    window_us: int,
    event_type: str | None = "click",
) -> DataFrame:
    """Stored events with as_of - window < occurred_at <= as_of, optionally of one type."""
    end_us = micros_of(as_of)
    start = F.timestamp_micros(F.lit(end_us - window_us))
    cond = (F.col("occurred_at") > start) & (F.col("occurred_at") <= F.timestamp_micros(F.lit(end_us)))
    if event_type is not None:
        cond = cond & (F.col("event_type") == F.lit(event_type))
    return stored.where(cond).select("event_id", "entity_id", "event_type", "occurred_at")
