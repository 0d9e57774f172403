"""Versioned feature definitions shared by training, batch scoring and serving.

A feature is a declarative spec (aggregate kind, event type, trailing window) rather
than code, so every path that computes features reads the same definition and the
point-in-time engine can plan all of them in one pass over the events.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass

MICROS_PER_SECOND = 1_000_000
HOUR_US = 3600 * MICROS_PER_SECOND
DAY_US = 24 * HOUR_US


@dataclass(frozen=True)
class FeatureSpec:
    """One windowed feature over an entity's events at a decision time T.

    kind:
      - "mean":    mean of the payload value of matching events in (T - window, T];
                   NULL when there are none.
      - "count":   number of matching events in (T - window, T], as a double.
      - "recency": seconds from the latest matching event at or before T to T,
                   with unbounded lookback; NULL when there is none.
    event_type: exact, case-sensitive type to match; None matches every type.
    window_us: trailing window length in microseconds (a fixed duration);
               None for unbounded lookback (recency only).
    """

    name: str
    kind: str
    event_type: str | None
    window_us: int | None

    def __post_init__(self):
        if self.kind not in ("mean", "count", "recency"):
            raise ValueError(f"unknown feature kind {self.kind!r}")
        if self.kind == "recency":
            if self.window_us is not None:
                raise ValueError("recency features have unbounded lookback")
        elif self.window_us is None or self.window_us <= 0:
            raise ValueError(f"{self.name}: windowed features need a positive window")


@dataclass(frozen=True)
class FeatureSet:
    feature_set_id: str
    version: str
    features: tuple[FeatureSpec, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def definitions(self) -> str:
        """The ordered specs as key-sorted JSON."""
        return json.dumps([asdict(f) for f in self.features], sort_keys=True)

    def manifest_hash(self) -> str:
        """First 12 hex digits of SHA-256 over the definitions."""
        return hashlib.sha256(self.definitions().encode("utf-8")).hexdigest()[:12]


# The default entity feature set: names, order and version are part of the model
# contract and must not change without a version bump.
DEFAULT_FEATURE_SET = FeatureSet(
    feature_set_id="default_entity_features",
    version="1.0.0",
    features=(
        FeatureSpec("rolling_mean_value_7d", "mean", "interaction", 7 * DAY_US),
        FeatureSpec("count_clicks_7d", "count", "click", 7 * DAY_US),
        FeatureSpec("recency_seconds_since_last_click", "recency", "click", None),
        FeatureSpec("count_events_24h", "count", None, DAY_US),
    ),
)

FEATURE_NAMES = DEFAULT_FEATURE_SET.names

# Purchase behaviour over longer windows, versioned apart from the default set.
PURCHASE_FEATURE_SET = FeatureSet(
    feature_set_id="purchase_entity_features",
    version="2.0.0",
    features=(
        FeatureSpec("mean_purchase_value_30d", "mean", "purchase", 30 * DAY_US),
        FeatureSpec("count_views_14d", "count", "view", 14 * DAY_US),
        FeatureSpec("recency_seconds_since_last_purchase", "recency", "purchase", None),
        FeatureSpec("count_events_72h", "count", None, 3 * DAY_US),
    ),
)

# Warnings attached to a computed vector, in this order, when the named feature is NULL.
WARNING_NO_INTERACTIONS = "no_interactions_in_7d_window"
WARNING_NO_CLICKS = "no_click_history"
DEFAULT_WARNINGS = (
    ("rolling_mean_value_7d", WARNING_NO_INTERACTIONS),
    ("recency_seconds_since_last_click", WARNING_NO_CLICKS),
)
