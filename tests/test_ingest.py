"""Parsing, validation, merges and quarantine: edge cases and the brute-force model."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import as_naive_utc, envelopes, utc
from model import FleetModel
from wattline.operators import ingest, state
from wattline.plans import alarms as alarm_jobs
from wattline.plans import ingest as ingest_jobs
from wattline.plans.base import Fleet

os.environ["TZ"] = "UTC"
time.tzset()

T0 = utc(2026, 3, 1, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def rows_of(df, key):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r.asDict()
            for r in df.collect()}


# ---------------------------------------------------------------- routing

def test_topics_accept_and_reject(spark):
    env = envelopes(spark, [
        (1, "devices/7/realtime", "{}", at(0)),
        (2, "devices/7/realtime/x/realtime", "{}", at(1)),
        (3, "x/7/realtime", "{}", at(2)),
        (4, "devices//realtime", "{}", at(3)),
        (5, "devices/SN0007/realtime", "{}", at(4)),
        (6, "Devices/7/Realtime", "{}", at(5)),
        (7, "devices/SN0007/rpc_ack", '{"response_id": "A"}', at(6)),
        (8, "devices/7/heartbeat", "{}", at(7)),
        (9, "devices/7/realtime", "[1]", at(8)),
        (10, "devices/7/realtime", "{bad", at(9)),
        (11, "devices/7/realtime", "null", at(10)),
        (12, "devices/7/realtime", "", at(11)),
        (13, "devices/7/realtime", '{"a": {"b": 1, "b": 2}}', at(12)),
        (14, "devices/7/rpc_ack", '{"response_id": "B"}', at(13)),
        (15, "devices/9223372036854775807/realtime", "{}", at(14)),
        (16, "devices/9223372036854775808/realtime", "{}", at(15)),
    ])
    routed = {r.seq: r for r in ingest.route_messages(env).collect()}
    assert set(routed) == {1, 2, 7, 14, 15}
    assert routed[1].device_id == 7 and routed[2].device_id == 7
    assert routed[7].device_sn == "SN0007" and routed[7].device_id is None
    assert routed[14].device_sn == "7"
    known = ingest.known_devices(spark.createDataFrame([], "id bigint"),
                                 spark.createDataFrame([], "device_id bigint, first_ord struct<received_at:timestamp,seq:bigint>"))
    reasons = {r.seq: r.reason for r in ingest.quarantine(env, known).collect()}
    assert reasons == {3: "topic", 4: "topic", 5: "topic", 6: "topic", 8: "topic", 16: "topic",
                       9: "body", 10: "body", 11: "body", 12: "body", 13: "body"}


# ---------------------------------------------------------------- normalizers

def test_realtime_lenient_defaults(spark):
    env = envelopes(spark, [
        (1, "devices/1/realtime", "{}", at(0)),
        # made-up readings with strings, fractions and booleans for numbers
        (2, "devices/1/realtime", '{"soc":"12","pv":12.9,"grid":-12.9,"load":"12.9","batt":true,"soh":null}', at(1)),
        (3, "devices/1/realtime", '{"soc":101}', at(2)),
        (4, "devices/1/realtime", '{"pv":"1_000","q_a":" 7 "}', at(3)),
        (5, "devices/1/realtime", '{"pv":4294967296}', at(4)),
        (6, "devices/1/realtime", '{"e_pv_today":99999999999999999999}', at(5)),
    ])
    out = {r.seq: r for r in ingest.normalize_realtime(ingest.route_messages(env)).collect()}
    assert out[1].soh == 100 and out[1].soc == 0 and out[1].pv == 0
    r = out[2]
    assert (r.soc, r.pv, r.grid, r.load, r.batt, r.soh) == (12, 12, -12, 0, 1, 100)
    assert out[4].pv == 0 and out[4].q_a == 7
    assert set(out) == {1, 2, 4}


def test_only_whole_numbers_can_be_too_large(spark):
    """The values are made up for this test."""
    default = ['"1e30"', '"12345678901234567890.5"', '"soon"', "null", "[1]", '{"a":1}', '""', '"123456789012345678901 Wh"']
    rejected = ["12345678901e9", "1e30", "-1e19", "9223372036854775808", '"9223372036854775808"', '" -12345678901234567890 "', "1" * 40]
    env = envelopes(spark, [(i, "devices/1/realtime", f'{{"e_pv_today":{value}}}', at(i)) for i, value in enumerate(default + rejected)])
    out = {r.seq: r.e_pv_today for r in ingest.normalize_realtime(ingest.route_messages(env)).collect()}
    assert out == dict.fromkeys(range(len(default)), 0)


def test_history_strict_measures_and_time(spark):
    env = envelopes(spark, [
        (1, "devices/2/history", "{}", utc(2026, 3, 1, 12, 0, 0, 700000)),
        (2, "devices/2/history", '{"pv_wh_total": null}', at(1)),
        (3, "devices/2/history", '{"pv_wh_total": -1}', at(2)),
        (4, "devices/2/history", '{"grid_wh_total": -1, "ts": "2026-02-01T03:00:00+08:00"}', at(3)),
        (5, "devices/2/history", '{"ts": "2026-02-01"}', at(4)),
        (6, "devices/2/history", '{"ts": ""}', at(5)),
        (7, "devices/2/history", '{"ts": "2026-02-24 09:25:00", "device_id": 99}', at(6)),
        (8, "devices/2/history", '{"ts": "not-a-time"}', at(7)),
        (9, "devices/2/history", '{"charge_wh_total": "abc"}', at(8)),
    ])
    out = {r.seq: r for r in ingest.normalize_history(ingest.route_messages(env)).collect()}
    assert set(out) == {1, 4, 6, 7}
    assert out[1].ts == dt.datetime(2026, 3, 1, 12, 0, 0)
    assert all(getattr(out[1], m) == 0 for m in ingest.ENERGY_MEASURES)
    assert out[4].ts == dt.datetime(2026, 1, 31, 19, 0, 0) and out[4].grid_wh_total == -1
    assert out[6].ts == dt.datetime(2026, 3, 1, 12, 0, 5)
    assert out[7].device_id == 2 and out[7].ts == dt.datetime(2026, 2, 24, 9, 25, 0)


def test_alarm_events_defaults_and_rejections(spark):
    env = envelopes(spark, [
        (1, "devices/3/alarm", "{}", at(0.5)),
        (2, "devices/3/alarm", '{"level": null}', at(1)),
        (3, "devices/3/alarm", '{"status": "CLEARED"}', at(2)),
        (4, "devices/3/alarm", '{"status": "cleared", "code": "E1234"}', at(3)),
        (5, "devices/3/alarm", '{"status": "cleared", "code": 7}', at(4)),
        (6, "devices/3/alarm", '{"code": 5, "ack": "yes"}', at(5)),
        (7, "devices/3/alarm", '{"code": 5, "extra": {"soc": 1}, "remark": 3, "cleared_at": "2026-03-01T00:00:00Z"}', at(6)),
    ])
    out = {r.seq: r for r in ingest.normalize_alarm_events(ingest.route_messages(env)).collect()}
    assert set(out) == {1, 5, 7}
    r = out[1]
    assert (r.alarm_type, r.code, r.level, r.status, r.is_clear, r.ack) == ("unknown", 0, "info", "active", False, False)
    assert json.loads(r.extra) == {} and r.trigger_at == dt.datetime(2026, 3, 1, 12, 0, 0)
    assert out[5].is_clear and out[5].cleared_at == dt.datetime(2026, 3, 1, 12, 0, 4)
    assert out[7].remark is None and json.loads(out[7].extra) == {"soc": 1}
    assert out[7].cleared_at == dt.datetime(2026, 3, 1, 0, 0, 0)


def test_params_and_acks(spark):
    env = envelopes(spark, [
        (1, "devices/4/para", '{"para": {"control_mode": "auto"}}', at(0.3)),
        (2, "devices/4/para", '{"updated_at": null}', at(1)),
        (3, "devices/4/para", '{"updated_at": "2026-01-01T00:00:00Z"}', at(2)),
        (4, "devices/SN0004/rpc_ack", '{"response_id": "A", "status": "ok"}', at(3)),
        (5, "devices/SN0004/rpc_ack", '{"request_id": "A"}', at(4)),
        (6, "devices/SN0004/rpc_ack", '{"response_id": "B", "status": "SUCCESS", "message": {"code": 7}}', at(5)),
        (7, "devices/SN0004/rpc_ack", '{"response_id": "", "status": "success"}', at(6)),
    ])
    routed = ingest.route_messages(env)
    params = {r.seq: r for r in ingest.normalize_params(routed).collect()}
    assert set(params) == {1, 3}
    assert params[1].updated_at == dt.datetime(2026, 3, 1, 12, 0, 0)
    assert json.loads(params[1].para)["para"] == {"control_mode": "auto"}
    acks = {r.seq: r for r in ingest.normalize_rpc_acks(routed).collect()}
    assert set(acks) == {4, 6}
    assert acks[4].status == "error" and acks[6].status == "error"
    assert json.loads(acks[6].message) == {"code": 7}


# ---------------------------------------------------------------- merges

def test_realtime_last_arrival_replaces_whole_row(spark):
    env = envelopes(spark, [(1, "devices/9/realtime", '{"pv": 5}', at(0)),
                            (2, "devices/9/realtime", '{"soc": 9}', at(1))])
    rt = ingest.normalize_realtime(ingest.route_messages(env))
    snap = state.merge_realtime(None, rt).collect()
    assert len(snap) == 1 and snap[0].soc == 9 and snap[0].pv == 0


def test_history_correction_replaces_never_adds(spark):
    ts = '"2026-03-01T10:00:00Z"'
    env = envelopes(spark, [(1, "devices/9/history", '{"pv_wh_total": 10, "ts": %s}' % ts, at(0)),
                            (2, "devices/9/history", '{"pv_wh_total": 7, "ts": %s}' % ts, at(1)),
                            (3, "devices/9/history", '{"pv_wh_total": 10, "ts": %s}' % ts, at(1))])
    hist = state.merge_history(None, ingest.normalize_history(ingest.route_messages(env))).collect()
    assert len(hist) == 1 and hist[0].pv_wh_total == 10  # seq 3 arrived last (same time, larger seq)


def test_params_last_arrival_wins_even_if_older(spark):
    env = envelopes(spark, [(1, "devices/9/para", '{"updated_at": "2026-02-02T00:00:00Z", "v": 1}', at(0)),
                            (2, "devices/9/para", '{"updated_at": "2026-01-01T00:00:00Z", "v": 2}', at(1))])
    out = state.merge_params(None, ingest.normalize_params(ingest.route_messages(env))).collect()
    assert json.loads(out[0].para)["v"] == 2


def test_register_devices_serials(spark):
    devices = spark.createDataFrame([(7, "SN0007", dt.datetime(2025, 1, 1))], "id bigint, device_sn string, created_at timestamp")
    env = envelopes(spark, [(1, "devices/12345/realtime", "{}", at(0)), (2, "devices/7/realtime", "{}", at(1)),
                            (3, "devices/8/history", "{}", at(2)), (4, "devices/9/alarm", "{}", at(3))])
    routed = ingest.route_messages(env)
    first = ingest.first_valid_reports(ingest.normalize_realtime(routed), ingest.normalize_history(routed))
    full = devices.select("id", "device_sn", "created_at")
    reg = {r.id: r for r in state.register_devices(full, first).collect()}
    assert set(reg) == {7, 8, 12345}
    assert reg[12345].device_sn == "SN12345" and reg[8].device_sn == "SN0008"
    assert reg[8].created_at == dt.datetime(2026, 3, 1, 12, 0, 2)


# ---------------------------------------------------------------- brute force

def _table(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def odd_model(odd_dir):
    devices = _table(odd_dir, "devices")
    model = FleetModel(devices, _table(odd_dir, "rpc_log"))
    return model.run(_table(odd_dir, "messages"))


def test_snapshot_matches_model(spark, odd_dir, odd_model):
    got = rows_of(ingest_jobs.ingest_realtime_snapshot(spark, odd_dir), "device_id")
    want = odd_model.snapshot
    assert set(got) == set(want)
    for k, row in want.items():
        assert got[k]["updated_at"] == as_naive_utc(row["updated_at"])
        assert all(got[k][n] == row[n] for n in row if n not in ("device_id", "updated_at")), k


def test_history_matches_model(spark, odd_dir, odd_model):
    got = rows_of(ingest_jobs.ingest_energy_history(spark, odd_dir), ("device_id", "ts"))
    want = {(d, as_naive_utc(ts)): v for (d, ts), v in odd_model.history.items()}
    assert set(got) == set(want)
    for k, row in want.items():
        assert all(got[k][m] == row[m] for m in ingest.ENERGY_MEASURES)


def test_params_match_model(spark, odd_dir, odd_model):
    got = rows_of(ingest_jobs.ingest_device_params(spark, odd_dir), "device_id")
    assert set(got) == set(odd_model.params)
    for k, row in odd_model.params.items():
        assert json.loads(got[k]["para"]) == row["para"]
        assert got[k]["updated_at"] == as_naive_utc(row["updated_at"])


def test_quarantine_matches_model(spark, odd_dir, odd_model):
    got = {r.seq: r.reason for r in ingest_jobs.quarantine_messages(spark, odd_dir).collect()}
    assert got == odd_model.quarantine


def _same_alarm(got, want):
    for field in ("device_id", "alarm_type", "code", "level", "status", "repeat_count", "remark",
                  "cleared_by", "ack", "ack_by"):
        assert got[field] == want[field], field
    for field in ("first_triggered_at", "last_triggered_at", "cleared_at", "ack_time"):
        assert got[field] == as_naive_utc(want[field]), field
    assert json.loads(got["extra"]) == want["extra"]


def test_open_alarms_match_model(spark, odd_dir, odd_model):
    got = rows_of(alarm_jobs.ingest_alarm_lifecycle(spark, odd_dir), "alarm_id")
    want = {row["alarm_id"]: row for row in odd_model.open.values()}
    assert set(got) == set(want)
    for k in want:
        _same_alarm(got[k], want[k])


def test_archive_matches_model(spark, odd_dir, odd_model):
    got = rows_of(alarm_jobs.archive_alarm_episodes(spark, odd_dir), "alarm_id")
    want = {row["alarm_id"]: row for row in odd_model.archive}
    assert set(got) == set(want)
    for k in want:
        _same_alarm(got[k], want[k])
        assert got[k]["duration_secs"] == want[k]["duration_secs"]
        assert got[k]["archived_at"] == as_naive_utc(want[k]["archived_at"])


def _message(text):
    """Reply messages that were objects or lists compare as parsed JSON."""
    try:
        return json.loads(text) if text and text[:1] in "[{" else text
    except ValueError:
        return text


def test_settlement_matches_model(spark, odd_dir, odd_model):
    got = rows_of(ingest_jobs.settle_rpc_commands(spark, odd_dir), "id")
    assert set(got) == set(odd_model.rpc)
    for k, row in odd_model.rpc.items():
        assert got[k]["status"] == row["status"], k
        assert _message(got[k]["message"]) == _message(row["message"]), k
        assert got[k]["confirmed_at"] == as_naive_utc(row["confirmed_at"])


def test_accepted_plus_quarantined_covers_input(spark, odd_dir):
    fleet = Fleet(spark, odd_dir)
    accepted = set()
    for df in (fleet.realtime, fleet.history_rows, fleet.acks):
        accepted |= {r.seq for r in df.select("seq").collect()}
    from wattline.operators.ingest import known_events
    for df in (known_events(fleet.alarm_events, fleet.known), known_events(fleet.param_docs, fleet.known)):
        accepted |= {r.seq for r in df.select("seq").collect()}
    quarantined = {r.seq for r in ingest_jobs.quarantine_messages(spark, odd_dir).collect()}
    everything = {r.seq for r in fleet.messages.select("seq").distinct().collect()}
    assert accepted | quarantined == everything and not accepted & quarantined


def test_a_body_is_one_object_and_nothing_more(spark):
    """The malformed bodies are made up for this test."""
    from wattline.functions.json import parse_object
    good = ['{"soc":50}', ' {"a":[1,{"b":null}]} \n', "{}"]
    bad = ['{"soc":50} trailing', '{"soc":50}{"soc":60}', '{"soc":50},{"soc":60}', '{"soc":50}]', '{"soc":50},1', '{"a":1,"a":2}', "[1]", "", None]
    rows = spark.createDataFrame([(p,) for p in good + bad], "payload string").coalesce(1)
    parsed = rows.select("payload", parse_object(F.col("payload")).isNotNull().alias("ok")).collect()
    assert {r.payload for r in parsed if r.ok} == set(good)
