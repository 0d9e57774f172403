"""Feature sets other than the default one."""

from dataclasses import replace

import pytest
from helpers import days, event, hours, keys, stored, ts

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, HOUR_US, PURCHASE_FEATURE_SET, FeatureSpec
from chronofeat.operators.features import point_in_time_features
from chronofeat.session import workspace
from chronofeat.sources.stores import FeatureSetStore


def test_purchase_features_keep_to_their_windows(spark):
    at = ts("2025-03-10 07:30:00")
    rows = [
        event("a", "e", "purchase", at - days(30), 1000),  # just outside 30 days
        event("b", "e", "purchase", at - days(29), 4),
        event("c", "e", "purchase", at - hours(71), 8),
        event("d", "e", "view", at - days(14)),  # just outside 14 days
        event("f", "e", "view", at - days(13)),
        event("g", "e", "view", at),
        event("h", "e", "purchase", at + hours(1), 5000),
    ]
    got = point_in_time_features(stored(spark, rows), keys(spark, [("e", at), ("none", at)]), PURCHASE_FEATURE_SET)
    found = {r.entity_id: [r[n] for n in PURCHASE_FEATURE_SET.names] for r in got.collect()}
    assert found == {"e": [6.0, 2.0, 71 * 3600.0, 2.0], "none": [None, 0.0, None, 0.0]}


def test_recorded_definitions_do_not_change(spark):
    store = FeatureSetStore(spark, workspace(spark, "feature-set-test"))
    store.record(DEFAULT_FEATURE_SET)
    store.record(PURCHASE_FEATURE_SET)
    store.record(PURCHASE_FEATURE_SET)
    changed = replace(PURCHASE_FEATURE_SET, features=PURCHASE_FEATURE_SET.features[:2])
    with pytest.raises(ValueError):
        store.record(changed)
    store.record(replace(changed, version="2.1.0"))
    assert store.read().count() == 3


def test_means_over_dense_histories_add_up_for_any_window(spark):
    """One value an hour, so each window's mean is known and every block of buckets is full."""
    start, n = ts("2025-01-01 00:00:00"), 24 * 20
    rows = [event(f"e{i}", "e", "view", start + hours(i), i) for i in range(n)]
    windows = (1, 2, 3, 24, 24 * 7, 24 * 11)
    dense = replace(DEFAULT_FEATURE_SET, features=tuple(FeatureSpec(f"mean_{w}h", "mean", "view", w * HOUR_US) for w in windows))
    asked = [start + hours(h) for h in (0, 1, 23, 24, 167, 168, 169, 400.5, n + 5)]
    for r in point_in_time_features(stored(spark, rows), keys(spark, [("e", at) for at in asked]), dense).collect():
        at = (r.as_of_ts - start.replace(tzinfo=None)).total_seconds() / 3600
        for w in windows:
            inside = [i for i in range(n) if at - w < i <= at]
            assert r[f"mean_{w}h"] == (sum(inside) / len(inside) if inside else None), (at, w)
