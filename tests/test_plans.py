"""Plan shapes: what the optimizer must keep true as data grows."""

from __future__ import annotations

import os
import tempfile

from conftest import envelopes, utc
from wattline.functions.json import with_fields
from wattline.operators import alarms, energy, ingest
from wattline.plans import accounts as account_jobs
from wattline.plans import alarms as alarm_jobs
from wattline.plans import energy as energy_jobs
from wattline.plans import fleet as fleet_jobs
from wattline.plans import ingest as ingest_jobs
from wattline.plans.base import Fleet


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_cartesian_or_single_partition_window(spark, small_dir):
    for job in (energy_jobs.energy_rollup_month_daily, energy_jobs.owner_energy_rollup,
                alarm_jobs.owner_open_alarms, fleet_jobs.owner_realtime):
        plan = physical(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        # The only windows left number a table of one row per partition (or per
        # partition and owner); no window spans all result rows in one task.
        for spec in plan.split("windowspecdefinition(")[1:]:
            assert spec.startswith(("_part", "user_id")), spec[:80]


def test_month_partitions_are_pruned(spark, small_dir):
    fleet = Fleet(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="history-")
    fleet.history.write.mode("overwrite").partitionBy("ts_month").parquet(os.path.join(folder, "h"))
    stored = spark.read.parquet(os.path.join(folder, "h"))
    rollup = energy.energy_rollup(stored, fleet.devices, "month", as_of="2026-03-15T12:00:00Z", numbered=False)
    plan = rollup._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ts_month" in plan and "2026-03-01" in plan
    months = {r.ts_month for r in stored.select("ts_month").distinct().collect()}
    assert len(months) > 1
    assert rollup.count() == energy.energy_rollup(fleet.history, fleet.devices, "month",
                                                  as_of="2026-03-15T12:00:00Z", numbered=False).count()


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical(account_jobs.expire_codes(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,email:string,expires_at:timestamp,used:boolean>" in plan


def test_last_arrival_merge_aggregates_before_the_shuffle(spark, small_dir):
    plan = physical(Fleet(spark, small_dir).history.select("device_id", "ts", "pv_wh_total"))
    assert "partial_max" in plan


def test_each_payload_is_parsed_once_to_find_rejected_messages(spark):
    messages = envelopes(spark, [(1, "devices/1/realtime", "{}", utc(2026, 1, 1))])
    known = spark.createDataFrame([], "device_id bigint, registered boolean, first_ord struct<received_at: timestamp, seq: bigint>")
    plan = ingest.quarantine(messages, known)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == len(ingest.KINDS)


def test_only_keys_that_hold_numbers_are_read_as_numbers(spark):
    messages = envelopes(spark, [(1, "devices/1/alarm", "{}", utc(2026, 1, 1))])
    body = with_fields(messages.selectExpr("parse_json(payload) AS body"), ["code", "level"], raw=True, numeric=("code",))
    assert body.schema["_L"].dataType.fieldNames() == ["code"]
    assert body.schema["_V"].dataType.fieldNames() == ["code", "level"]


def test_reports_are_read_for_devices_outside_the_registry_alone(spark):
    # Made up for this test: device 1 is registered, device 2 is not.
    messages = envelopes(spark, [(i, f"devices/{i}/realtime", '{"soc": 5}', utc(2026, 1, i)) for i in (1, 2)])
    registry = spark.createDataFrame([(1,)], "id bigint")
    reports = ingest.new_device_reports(messages, registry).collect()
    assert [(r.device_id, r.first_ord.seq) for r in reports] == [(2, 2)]


def test_quality_report_shuffles_no_payload(spark, small_dir):
    plan = physical(ingest_jobs.ingest_quality_report(spark, small_dir))
    assert "first(payload" not in plan


def test_topics_are_taken_apart_once(spark):
    messages = envelopes(spark, [(1, "devices/1/realtime", "{}", utc(2026, 1, 1))])
    plan = ingest.topics_of(messages, ("realtime",)).select("device_id")._jdf.queryExecution().optimizedPlan().toString()
    filters = [line.lower() for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("split" in line or "rlike" in line for line in filters)


def test_flapping_keys_read_only_needed_columns_of_alarm_events(spark, small_dir):
    plan = physical(alarm_jobs.alarm_flapping_keys(spark, small_dir))
    assert "is_clear" in plan and "remark" not in plan and "extra" not in plan


def test_alarms_are_followed_once_for_their_onset_readings(spark, small_dir):
    assert "is_clear" not in physical(alarm_jobs.alarm_onset_readings(spark, small_dir))


def test_alarms_are_followed_once_when_open_and_closed_ones_are_stored(spark):
    # An alarm made up for this test.
    messages = envelopes(spark, [(1, "devices/1/alarm", '{"code": 5}', utc(2026, 1, 1))])
    events = ingest.normalize_alarm_events(ingest.route_messages(messages))
    outcome = alarms.advance_alarms(None, events, both_read=True)
    assert "Window" not in physical(outcome.open) and "Window" not in physical(outcome.archived)
    assert [r.alarm_id for r in outcome.open.collect()] == [1] and outcome.archived.isEmpty()
