"""Features at daily midnights: the plan for grids against the one for any time, and grids limited to some rows."""

import pytest
from helpers import days, event, hours, keys, stored, ts

from chronofeat.functions.featureset import FEATURE_NAMES
from chronofeat.operators import features as FT

D = ts("2024-06-15 00:00:00")


def test_midnights_have_the_same_features_without_a_join(spark):
    rows = [event(f"r{i}", f"e{i % 2}", ("click", "interaction", "view")[i % 3], D - hours(5 * i), i / 8) for i in range(60)]
    rows += [event("edge", "e0", "interaction", D, 3.0), event("start", "e0", "interaction", D - days(7), 70.0), event("big", "e1", "interaction", D - days(8), 1e300)]
    asked = keys(spark, [(e, D + days(d)) for e in ("e0", "e1", "unknown", None) for d in range(-12, 12)] + [("e0", D), ("e0", None)])
    events = stored(spark, rows)
    plain = FT.point_in_time_features(events, asked, midnights=True)
    assert sorted(map(str, plain.collect())) == sorted(map(str, FT.point_in_time_features(events, asked).collect()))
    assert "Join" not in plain._jdf.queryExecution().executedPlan().toString()


def test_a_key_off_midnight_is_refused(spark):
    events = stored(spark, [event("a", "e", "click", D)])
    with pytest.raises(Exception, match="no UTC midnight"):
        FT.point_in_time_features(events, keys(spark, [("e", D + hours(1))]), midnights=True).collect()


def test_a_grid_among_given_rows_is_that_part_of_the_grid(spark):
    events = stored(spark, [event("a", "e1", "click", D), event("b", "e2", "view", D)])
    times = [D, D + days(1)]
    labels = keys(spark, [("e1", D), ("e1", D), ("e1", D + hours(1)), ("e2", D + days(1)), ("e2", D + days(2)), ("unknown", D), (None, D)])
    part = FT.entity_time_grid(events, times, among=labels)
    assert sorted(map(tuple, part.collect())) == sorted(map(tuple, FT.entity_time_grid(events, times).intersect(labels).collect()))
    assert part.count() == 2
