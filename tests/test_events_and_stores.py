import json
import tempfile

import pytest
from helpers import event, raw_events, ts

from chronofeat.operators import events as E
from chronofeat.plans import jobs
from chronofeat.sources.stores import JobExistsError, OfflineStore, OnlineStore, UnknownJobError, upsert_latest
from chronofeat.functions.featureset import DEFAULT_FEATURE_SET, FEATURE_NAMES

T0 = ts("2024-01-01 00:00:00")


def fresh(name):
    return tempfile.mkdtemp(prefix=f"chronofeat-test-{name}-")


@pytest.mark.parametrize(
    "payload,reason,value",
    [
        (None, None, 0.0), ("", None, 0.0), ("   ", None, 0.0), ('{"value": 3}', None, 3.0),
        ('{"value": "2.5"}', None, 2.5), ('{"value": " 2.5 "}', None, 2.5), ('{"value": true}', None, 1.0),
        ('{"value": false}', None, 0.0), ('{"value": null}', None, 0.0), ('{"other": 1}', None, 0.0),
        ('{"value": "x"}', "bad_value", None), ('{"value": "NaN"}', "bad_value", None),
        ('{"value": "1,5"}', "bad_value", None), ('{"value": [1]}', "bad_value", None),
        ("[1, 2]", "bad_payload", None), ("not json", "bad_payload", None), ('{"value": 1.5', "bad_payload", None),
    ],
)
def test_normalize_rules(spark, payload, reason, value):
    raw = raw_events(spark, [("id", "e", "click", T0, T0, payload)])
    r = E.normalize_events(raw).collect()[0]
    assert r["reject_reason"] == reason
    assert r["value"] == value
    if reason is None:
        assert isinstance(json.loads(r["payload_json"]), dict)


def test_missing_field_reasons_in_order(spark):
    raw = raw_events(spark, [(None, None, None, None, None, "bad"), ("a", None, None, None, None, "bad"),
                             ("a", "e", None, None, None, None), ("a", "e", "t", None, None, None),
                             ("a", "e", "t", T0, None, None)])
    got = [r["reject_reason"] for r in E.normalize_events(raw).collect()]
    assert sorted(got) == sorted(["missing_event_id", "missing_entity_id", "missing_event_type",
                                  "missing_occurred_at", "missing_ingested_at"])


def test_payload_json_sorts_keys(spark):
    raw = raw_events(spark, [("a", "e", "t", T0, T0, '{"b": 1, "a": {"d": 2, "c": 3}, "value": 2}')])
    r = E.normalize_events(raw).collect()[0]
    assert json.loads(r["payload_json"]) == {"a": {"c": 3, "d": 2}, "b": 1, "value": 2}
    assert list(json.loads(r["payload_json"])) == ["a", "b", "value"]


def test_dedupe_events_prefers_earliest_arrival_with_nulls_last(spark):
    raw = raw_events(spark, [("x", "e", "click", T0, None, "{}"), ("x", "e", "view", T0, ts("2024-01-05 00:00:00"), "{}"),
                             ("x", "e", "purchase", T0, ts("2024-01-03 00:00:00"), "{}")])
    r = E.dedupe_events(raw).collect()[0]
    assert r["event_type"] == "purchase" and r["copies"] == 3


def test_snapshot_job_ids_are_immutable(spark):
    off = OfflineStore(spark, fresh("snap"))
    rows = spark.createDataFrame([("e", T0, "1.0.0", 1.0, 2.0, 3.0, 4.0, "")],
                                 "entity_id string, as_of_ts timestamp, feature_set_version string, "
                                 "rolling_mean_value_7d double, count_clicks_7d double, "
                                 "recency_seconds_since_last_click double, count_events_24h double, warnings string")
    off.write_snapshot(rows, "job-a", DEFAULT_FEATURE_SET, ts("2024-01-01 00:00:00"))
    off.write_snapshot(rows, "job-b", DEFAULT_FEATURE_SET, ts("2024-01-02 00:00:00"))
    with pytest.raises(JobExistsError):
        off.write_snapshot(rows, "job-a", DEFAULT_FEATURE_SET)
    assert off.latest_job() == "job-b"
    with pytest.raises(UnknownJobError):
        off.read("nope")
    run = off.runs().where("materialization_job_id = 'job-a'").collect()[0]
    assert len(run["manifest_hash"]) == 12 and run["feature_set_id"] == "default_entity_features"


def test_online_upsert_replaces_whole_rows(spark):
    online = OnlineStore(spark, fresh("online"))
    cur = spark.createDataFrame(
        [("a", "0.9.0", T0, T0, 1.0, 1.0, 1.0, 1.0), ("b", "1.0.0", T0, T0, 2.0, 2.0, 2.0, 2.0)],
        "entity_id string, feature_set_version string, last_updated_at timestamp, as_of_ts timestamp, "
        "rolling_mean_value_7d double, count_clicks_7d double, recency_seconds_since_last_click double, count_events_24h double")
    online.publish(cur)
    latest = spark.createDataFrame([("a", T0, None, 5.0, None, 1.0, 9.0)],
                                   "entity_id string, as_of_ts timestamp, rolling_mean_value_7d double, count_clicks_7d double, "
                                   "recency_seconds_since_last_click double, count_events_24h double, extra double")
    now = ts("2024-02-01 00:00:00")
    online.publish(upsert_latest(online.read(), latest, now, FEATURE_NAMES, "1.0.0"))
    rows = {r["entity_id"]: r for r in online.read().collect()}
    assert rows["a"]["rolling_mean_value_7d"] is None and rows["a"]["feature_set_version"] == "1.0.0"
    assert rows["a"]["last_updated_at"] == now.replace(tzinfo=None) and "extra" not in online.read().columns
    assert rows["b"]["count_clicks_7d"] == 2.0 and online.current_version() == 1


@pytest.mark.parametrize("rest", [" garbage", "]", "}", '{"value": 2}', ', {"value": 2}'])
def test_text_after_the_payload_object_is_rejected(spark, rest):
    # made-up malformed payloads for the test
    row = E.normalize_events(raw_events(spark, [event("x", "e", "click", T0, payload='{"value": 1}' + rest)])).collect()[0]
    assert row["reject_reason"] == "bad_payload"


@pytest.mark.parametrize(
    "payload,want",
    [
        ('{"b": 1e999, "value": 2}', {"b": float("inf"), "value": 2}),
        ('{"b": "Infinity", "value": -1e999}', {"b": "Infinity", "value": float("-inf")}),
        ('{"b": "Infinity"}', {"b": "Infinity"}),
    ],
)
def test_numbers_beyond_doubles_stay_numbers(spark, payload, want):
    r = E.normalize_events(raw_events(spark, [("id", "e", "click", T0, T0, payload)])).collect()[0]
    assert r["reject_reason"] is None and json.loads(r["payload_json"]) == want and r["value"] == want.get("value", 0)


def test_objects_that_repeat_a_key_are_rejected(spark):
    r = E.normalize_events(raw_events(spark, [("id", "e", "click", T0, T0, '{"a": 1, "a": 2}')])).collect()[0]
    assert r["reject_reason"] == "bad_payload"


def test_metrics_log_without_records_has_all_fields(spark):
    from chronofeat.operators import monitoring as MON
    from chronofeat.sources.stores import MetricsLog
    from chronofeat.sources.tables import LABEL_SCHEMA, SCORED_RUN_SCHEMA

    none = MON.classification_metrics(spark.createDataFrame([], SCORED_RUN_SCHEMA), spark.createDataFrame([], LABEL_SCHEMA))
    log = MetricsLog(spark, fresh("metrics"))
    log.append(none.withColumnRenamed("materialization_job_id", "period"), T0)
    assert log.read_all().select("period", "accuracy", "precision", "recall", "n", "n_unscored", "logged_at").count() == 0


def test_stored_events_sorts_its_rows_once(spark):
    rows = E.stored_events(raw_events(spark, [event("x", "e", "click", T0, 2.0), event("x", "e", "click", T0, 1.0), event(None, "e", "click", T0)]))
    assert rows._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert [(r["event_id"], r["value"]) for r in rows.collect()] == [("x", 1.0)]


def test_jobs_that_read_events_repeatedly_validate_the_feed_once(spark, tmp_path):
    raw_events(spark, [event("x", "e", "click", T0, 1.0), event("y", "e", "click", ts("2024-01-02 12:00:00"), 3.0)]).write.parquet(f"{tmp_path}/entity_events.parquet")
    latest = jobs.latest_features(spark, str(tmp_path))
    assert not [f for f in latest.inputFiles() if "entity_events" in f]
    assert [(r["entity_id"], r["count_clicks_7d"]) for r in latest.collect()] == [("e", 2.0)]
