"""Labels from later events and the skew of late arrivals, against plain loops over the events."""

import random

import pytest
from helpers import days, event, hours, stored, ts
from pyspark.sql import functions as F

from chronofeat.functions.featureset import DEFAULT_FEATURE_SET
from chronofeat.operators import features as FT
from chronofeat.operators import outcomes as OUT
from chronofeat.operators.skew import training_serving_skew

START = ts("2025-02-20 00:00:00")
TIMES = [START + days(i) for i in range(20)]
TYPES = ["click", "interaction", "purchase", "Purchase"]


@pytest.fixture(scope="module")
def feed():
    """Events made up for the test: one busy entity, late arrivals, and events on the exact time of a midnight."""
    rng, rows = random.Random(5), []
    for i in range(900):
        at = START + hours(rng.randrange(-240, 480)) if i % 9 == 0 else START + hours(rng.uniform(-240, 480))
        entity = "busy" if i % 3 == 0 else f"e{rng.randrange(12)}"
        late = hours(rng.choice([0, 0, 0, 1, 30, 400]))
        rows.append(event(f"id{i}", entity, rng.choice(TYPES), at, value=round(rng.uniform(-5, 50), 2), ingested=at + late))
    return rows


def plain_features(events, entity, t):
    mine = [e for e in events if e.entity_id == entity and e.occurred_at <= t]
    values = [e.value for e in mine if e.event_type == "interaction" and e.occurred_at > t - days(7)]
    clicks = [e.occurred_at for e in mine if e.event_type == "click"]
    return (
        sum(values) / len(values) if values else None,
        float(sum(c > t - days(7) for c in clicks)),
        (t - max(clicks)).total_seconds() if clicks else None,
        float(sum(e.occurred_at > t - days(1) for e in mine)),
    )


def utc_rows(df):
    return [r for r in df.withColumn("as_of_ts", F.unix_micros("as_of_ts")).collect()]


def micros(t):
    return int(t.timestamp()) * 1_000_000


class Event:
    def __init__(self, row):
        _, self.entity_id, self.event_type, self.occurred_at, self.ingested_at, payload = row
        self.value = float(payload.split(":")[1].rstrip("}"))


def test_skew_equals_features_over_arrived_events(spark, feed):
    events = [Event(r) for r in feed]
    entities = {e.entity_id for e in events}
    got = {(r.as_of_ts, r.feature): r for r in utc_rows(training_serving_skew(stored(spark, feed), TIMES))}
    assert len(got) == 4 * len(TIMES)
    seen = 0
    for t in TIMES:
        arrived = [e for e in events if e.ingested_at <= t]
        pairs = [(plain_features(events, e, t), plain_features(arrived, e, t)) for e in entities]
        for i, name in enumerate(DEFAULT_FEATURE_SET.names):
            apart = [(a[i], b[i]) for a, b in pairs if (a[i] is None) != (b[i] is None) or a[i] is not None and a[i] != pytest.approx(b[i], rel=1e-9, abs=0)]
            gaps = [abs(a - b) for a, b in apart if a is not None and b is not None]
            r = got[micros(t), name]
            assert (r.n_keys, r.n_different, r.n_null_when_served) == (len(entities), len(apart), sum(b is None for _, b in apart))
            assert r.mean_abs_difference == (pytest.approx(sum(gaps) / len(gaps)) if gaps else None)
            seen += len(apart)
    assert seen > 100


def test_nothing_differs_when_events_arrive_at_once(spark, feed):
    at_once = [(*r[:4], r[3], r[5]) for r in feed]
    got = training_serving_skew(stored(spark, at_once), TIMES).collect()
    assert {(r.n_different, r.n_null_when_served, r.mean_abs_difference) for r in got} == {(0, 0, None)}
    assert training_serving_skew(stored(spark, feed).limit(0), TIMES).count() == 0


def test_labels_come_from_the_horizon_after_each_time(spark, feed):
    train_end, val_end, until, ahead = START + days(8), START + days(14), START + days(18), days(3)
    rows = stored(spark, feed)
    got = utc_rows(OUT.outcome_training_set(rows, TIMES, "purchase", ahead, until, train_end, val_end))
    split = {}
    for t in TIMES:
        name, end = ("train", train_end) if t < train_end else ("val", val_end) if t < val_end else ("test", until)
        if t + ahead <= min(end, until):
            split[micros(t)] = name
    events = [Event(r) for r in feed]
    bought = {}
    for e in events:
        if e.event_type == "purchase":
            bought.setdefault(e.entity_id, []).append(e.occurred_at)
    expected = {
        (e, micros(t)): (int(any(t < b <= t + ahead for b in bought.get(e, []))), split[micros(t)])
        for e in {e.entity_id for e in events} for t in TIMES if micros(t) in split
    }
    assert {(r.entity_id, r.as_of_ts): (r.label, r.split) for r in got} == expected and len(got) == len(expected)
    assert {v[0] for v in expected.values()} == {0, 1} and {v[1] for v in expected.values()} == {"train", "val", "test"}
    grid = {(r.entity_id, r.as_of_ts): r.count_clicks_7d for r in utc_rows(FT.point_in_time_features(rows, FT.entity_time_grid(rows, TIMES)))}
    assert all(r.count_clicks_7d == grid[r.entity_id, r.as_of_ts] for r in got)


def test_no_settled_times_give_no_rows(spark, feed):
    assert OUT.outcome_training_set(stored(spark, feed), TIMES, observed_until=START).count() == 0
