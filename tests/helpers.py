"""Small builders for test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from chronofeat.operators import events as E
from chronofeat.sources.tables import DECISION_KEY_SCHEMA, RAW_EVENT_SCHEMA

UTC = timezone.utc


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


def raw_events(spark, rows):
    """rows: (event_id, entity_id, event_type, occurred_at, ingested_at, payload)."""
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def event(eid, entity, etype, at, value=None, ingested=None, payload=None):
    if payload is None:
        payload = json.dumps({} if value is None else {"value": value})
    return (eid, entity, etype, at, ingested or at, payload)


def stored(spark, rows):
    return E.stored_events(raw_events(spark, rows))


def keys(spark, pairs):
    return spark.createDataFrame(pairs, DECISION_KEY_SCHEMA)


def hours(h):
    return timedelta(hours=h)


def days(d):
    return timedelta(days=d)
