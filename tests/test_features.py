import json
from datetime import timedelta

import pytest
from helpers import days, event, hours, keys, stored, ts

from chronofeat.functions.featureset import FEATURE_NAMES
from chronofeat.operators import features as FT

T = ts("2024-06-15 12:00:00")
US = timedelta(microseconds=1)


def same(got, exp):
    return len(got) == len(exp) and all(
        (g is None and e is None) or (g is not None and e is not None and g == pytest.approx(e, rel=1e-12))
        for g, e in zip(got, exp)
    )


def vec(spark, rows, at=T, entity="e1"):
    out = FT.point_in_time_features(stored(spark, rows), keys(spark, [(entity, at)])).collect()
    assert len(out) == 1
    r = out[0]
    return tuple(r[n] for n in FEATURE_NAMES), r["warnings"]


def test_events_after_the_decision_change_nothing(spark):
    past = [event("p1", "e1", "interaction", T - hours(30), 2.5), event("p2", "e1", "click", T - hours(5))]
    later = [event(f"l{i}", "e1", kind, T + US * (i + 1), 70.0) for i, kind in enumerate(("interaction", "click", "view"))]
    assert vec(spark, past + later) == vec(spark, past)


def test_rows_in_any_order_give_the_same_features(spark):
    rows = [event(f"r{i}", "e1", ("click", "interaction", "view")[i % 3], T - hours(7 * i), i / 8) for i in range(12)]
    shuffled = rows[1::2] + rows[0::2][::-1]
    assert vec(spark, shuffled) == vec(spark, rows)


@pytest.mark.parametrize("shift", [timedelta(0), timedelta(minutes=17)])
def test_mean_holds_for_values_of_any_size(spark, shift):
    at = T + shift
    huge = event("old", "e1", "interaction", at - days(7) - hours(1) / 4, 1e30)
    for value in (2e12, 3e-19, -5.0):
        assert vec(spark, [huge, event("in", "e1", "interaction", at - days(2), value)], at=at)[0][0] == value
    both = [huge, event("x", "e1", "interaction", at - days(7) + US, 2e12), event("y", "e1", "interaction", at, 4e12)]
    assert vec(spark, both, at=at)[0][0] == 3e12


def test_feature_order():
    assert FEATURE_NAMES == [
        "rolling_mean_value_7d", "count_clicks_7d", "recency_seconds_since_last_click", "count_events_24h",
    ]


@pytest.mark.parametrize(
    "rows,expected,warnings",
    [
        ([], (None, 0.0, None, 0.0), "no_interactions_in_7d_window;no_click_history"),
        ([event("a", "e1", "click", T)], (None, 1.0, 0.0, 1.0), "no_interactions_in_7d_window"),
        ([event("a", "e1", "click", T + US)], (None, 0.0, None, 0.0), "no_interactions_in_7d_window;no_click_history"),
        ([event("a", "e1", "click", T - days(7))], (None, 0.0, 604800.0, 0.0), "no_interactions_in_7d_window"),
        ([event("a", "e1", "click", T - days(7) + US)], (None, 1.0, 604799.999999, 0.0), "no_interactions_in_7d_window"),
        ([event("a", "e1", "view", T - days(1) + US)], (None, 0.0, None, 1.0), "no_interactions_in_7d_window;no_click_history"),
        ([event("a", "e1", "view", T - days(1))], (None, 0.0, None, 0.0), "no_interactions_in_7d_window;no_click_history"),
        ([event("a", "e1", "interaction", T - hours(1), 10), event("b", "e1", "interaction", T - hours(2))],
         (5.0, 0.0, None, 2.0), "no_click_history"),
        ([event("a", "e1", "Click", T - hours(1)), event("b", "e1", " click", T - hours(1))],
         (None, 0.0, None, 2.0), "no_interactions_in_7d_window;no_click_history"),
    ],
)
def test_window_edges(spark, rows, expected, warnings):
    v, w = vec(spark, rows)
    assert same(v, expected)
    assert w == warnings
    # the same cases for a decision time inside an hour bucket rather than on its edge
    shift = timedelta(minutes=30, microseconds=500_000)
    moved = [(r[0], r[1], r[2], r[3] + shift, r[4] + shift, r[5]) for r in rows]
    v, w = vec(spark, moved, at=T + shift)
    assert same(v, expected)
    assert w == warnings


def test_boundary_and_inside_keys_together(spark):
    """Keys on and off hour boundaries share one entity's buckets."""
    rows = [
        event("a", "e1", "click", T - days(7)),
        event("b", "e1", "interaction", T - days(1), 4.0),
        event("c", "e1", "click", T - hours(1) + timedelta(minutes=10)),
        event("d", "e1", "interaction", T, 2.0),
        event("e", "e1", "view", T + timedelta(minutes=20)),
        event("f", "e1", "interaction", T + timedelta(minutes=40), 6.0),
    ]
    ats = [T - hours(1), T, T + timedelta(minutes=30), T + hours(1), T + days(1), T + days(7)]
    got = {
        r["as_of_ts"].timestamp(): tuple(r[n] for n in FEATURE_NAMES)
        for r in FT.point_in_time_features(stored(spark, rows), keys(spark, [("e1", a) for a in ats])).collect()
    }
    evs = [(r[3], r[2], json.loads(r[5]).get("value", 0.0)) for r in rows]
    for at in ats:
        inter = [v for t, ty, v in evs if ty == "interaction" and at - days(7) < t <= at]
        clicks = [t for t, ty, _ in evs if ty == "click" and t <= at]
        want = (
            sum(inter) / len(inter) if inter else None,
            float(sum(1 for t, ty, _ in evs if ty == "click" and at - days(7) < t <= at)),
            (at - max(clicks)).total_seconds() if clicks else None,
            float(sum(1 for t, _, _ in evs if at - days(1) < t <= at)),
        )
        assert same(got[at.timestamp()], want), at


def test_payload_value_conversions(spark):
    rows = [
        event("a", "e1", "interaction", T - hours(1), payload='{"value": "2.5"}'),
        event("b", "e1", "interaction", T - hours(2), payload='{"value": true}'),
        event("c", "e1", "interaction", T - hours(3), payload='{"value": null}'),
    ]
    v, _ = vec(spark, rows)
    assert v[0] == pytest.approx((2.5 + 1.0 + 0.0) / 3)


def _demo_events():
    rows = []
    base = ts("2024-03-01 00:00:00")
    for i in range(40):
        at = base + days(i // 3) + hours(i % 5)
        rows.append(event(f"evt-{i}", f"u{i % 4}", "click" if i % 2 == 0 else "interaction", at, 1 + i % 7))
    return rows


DEMO = {
    ("u0", "2024-03-05"): (None, 3, 162000, 0), ("u0", "2024-03-15"): (None, 4, 169200, 0),
    ("u0", "2024-03-25"): (None, 0, 1033200, 0), ("u1", "2024-03-05"): (11 / 3, 0, None, 1),
    ("u1", "2024-03-15"): (3.4, 0, None, 0), ("u1", "2024-03-25"): (None, 0, None, 0),
    ("u2", "2024-03-05"): (None, 3, 86400, 0), ("u2", "2024-03-15"): (None, 5, 162000, 0),
    ("u2", "2024-03-25"): (None, 0, 1026000, 0), ("u3", "2024-03-05"): (10 / 3, 0, None, 1),
    ("u3", "2024-03-15"): (4.0, 0, None, 1), ("u3", "2024-03-25"): (None, 0, None, 0),
}


def test_demo_grid(spark):
    st = stored(spark, _demo_events())
    grid = FT.entity_time_grid(st, ["2024-03-05", "2024-03-15", "2024-03-25"])
    out = FT.point_in_time_features(st, grid).collect()
    assert len(out) == 12
    for r in out:
        exp = DEMO[(r["entity_id"], r["as_of_ts"].strftime("%Y-%m-%d"))]
        assert same(tuple(r[n] for n in FEATURE_NAMES), exp)


def test_grid_is_generated_by_every_shuffle_partition(spark):
    """The entity list is tiny, but its expansion by the time list must not be left
    to the one or two partitions adaptive execution would merge it into."""
    st = stored(spark, _demo_events())
    grid = FT.entity_time_grid(st, ["2024-03-05", "2024-03-15", "2024-03-25"])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert grid.rdd.getNumPartitions() == parts
    assert grid.count() == 12


def test_repeated_keys_and_extra_columns_kept(spark):
    st = stored(spark, [event("a", "e1", "click", T - hours(1))])
    k = spark.createDataFrame([("e1", T, "r1"), ("e1", T, "r2"), ("zz", T, "r3")], "entity_id string, as_of_ts timestamp, rid string")
    out = {r["rid"]: r for r in FT.point_in_time_features(st, k).collect()}
    assert set(out) == {"r1", "r2", "r3"}
    assert out["r1"]["count_clicks_7d"] == out["r2"]["count_clicks_7d"] == 1.0
    assert out["r3"]["count_clicks_7d"] == 0.0 and out["r3"]["recency_seconds_since_last_click"] is None


def test_partitioning_does_not_change_results(spark, sf0001):
    from chronofeat.plans import jobs

    a = sorted(map(tuple, jobs.point_in_time_features(spark, sf0001).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = sorted(map(tuple, jobs.point_in_time_features(spark, sf0001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_plan_has_no_python_udf(spark, sf0001):
    from chronofeat.plans import jobs

    plan = jobs.point_in_time_features(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
