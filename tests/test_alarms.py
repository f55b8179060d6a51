"""Alarm episodes: the worked examples, incremental advance, and the read views."""

from __future__ import annotations

import datetime as dt

from conftest import envelopes, utc
from wattline.operators import alarms, ingest

T0 = utc(2026, 4, 1, 8, 0, 0)


def at(s):
    return T0 + dt.timedelta(seconds=s)


def events_of(spark, rows):
    env = envelopes(spark, rows)
    return ingest.normalize_alarm_events(ingest.route_messages(env))


RAISE = '{"alarm_type": "system", "code": 1001, "level": "critical"}'
CLEAR = '{"alarm_type": "system", "code": 1001, "status": "cleared"}'


def test_clear_raise_raise_clear_clear_raise(spark):
    ev = events_of(spark, [(1, "devices/5/alarm", CLEAR, at(0)), (2, "devices/5/alarm", RAISE, at(10)),
                           (3, "devices/5/alarm", RAISE, at(20)), (4, "devices/5/alarm", CLEAR, at(30)),
                           (5, "devices/5/alarm", CLEAR, at(40)), (6, "devices/5/alarm", RAISE, at(50))])
    outcome = alarms.advance_alarms(None, ev)
    archived = outcome.archived.collect()
    assert len(archived) == 1
    a = archived[0]
    assert (a.alarm_id, a.repeat_count, a.duration_secs, a.status) == (2, 2, 20, "cleared")
    opened = outcome.open.collect()
    assert len(opened) == 1
    o = opened[0]
    assert (o.alarm_id, o.repeat_count, o.status) == (6, 1, "active")
    assert o.first_triggered_at == dt.datetime(2026, 4, 1, 8, 0, 50)


def test_repeat_resets_acknowledgement_and_replays_count_once(spark):
    acked = '{"alarm_type": "system", "code": 1001, "ack": true, "ack_by": "ops"}'
    ev = events_of(spark, [(1, "devices/5/alarm", RAISE, at(0)), (2, "devices/5/alarm", acked, at(5)),
                           (3, "devices/5/alarm", RAISE, at(9)), (3, "devices/5/alarm", RAISE, at(9))])
    o = alarms.advance_alarms(None, ev).open.collect()[0]
    assert o.ack is False and o.ack_by is None and o.repeat_count == 3 and o.level == "critical"


def test_negative_duration_is_kept(spark):
    clear_early = '{"alarm_type": "system", "code": 1001, "status": "cleared", "cleared_at": "2026-04-01T07:00:00Z"}'
    ev = events_of(spark, [(1, "devices/5/alarm", RAISE, at(0)), (2, "devices/5/alarm", clear_early, at(30))])
    a = alarms.advance_alarms(None, ev).archived.collect()[0]
    assert a.duration_secs == -3600


def test_advance_in_batches_equals_one_batch(spark):
    rows = []
    seq = 0
    for device in (1, 2):
        for i, body in enumerate([RAISE, RAISE, CLEAR, RAISE, CLEAR, CLEAR, RAISE, RAISE]):
            seq += 1
            # events two hours apart so episodes span several hourly chunks
            rows.append((seq, f"devices/{device}/alarm", body, at(7200 * i + device)))
    rows.sort(key=lambda r: r[3])
    whole = alarms.advance_alarms(None, events_of(spark, rows))
    state = None
    archived = []
    for part in (rows[:5], rows[5:11], rows[11:]):
        step = alarms.advance_alarms(state, events_of(spark, part))
        state = spark.createDataFrame(step.open.collect(), step.open.schema)
        archived += step.archived.collect()
    key = lambda r: r.alarm_id
    assert sorted(state.collect(), key=key) == sorted(whole.open.collect(), key=key)
    assert sorted(archived, key=key) == sorted(whole.archived.collect(), key=key)


def test_unhandled_counts_on_empty_input(spark):
    empty = spark.createDataFrame([], "level string, status string")
    rows = alarms.unhandled_alarm_counts(empty).collect()
    assert [(r.level, r.alarm_count) for r in rows] == [(None, 0)]


def test_ack_by_code_zero_filters(spark):
    open_rows = spark.createDataFrame(
        [(1, 0, False, None, None), (2, 0, True, "x", None), (3, 5, False, None, None)],
        "alarm_id bigint, code int, ack boolean, ack_by string, ack_time timestamp")
    out = {r.alarm_id: r for r in alarms.ack_alarms_by_code(open_rows, 0, "ops", "2026-07-01T00:00:00Z").collect()}
    assert out[1].changed and out[1].ack and out[1].ack_by == "ops"
    assert not out[2].changed and out[2].ack_by == "x"
    assert not out[3].changed and not out[3].ack


def test_search_filters_treat_empty_as_absent(spark):
    open_rows = spark.createDataFrame(
        [(1, 10, "system", 0, "critical", "active", at(0), at(0), 1),
         (2, 99, "system", 7, "minor", "active", at(5), at(5), 1)],
        "alarm_id bigint, device_id bigint, alarm_type string, code int, level string, status string, "
        "first_triggered_at timestamp, last_triggered_at timestamp, repeat_count int")
    devices = spark.createDataFrame([(10, "SN0010")], "id bigint, device_sn string")
    found = alarms.search_alarms(open_rows, devices, level="", code=0).collect()
    assert [(r.alarm_id, r.device_sn, r.position) for r in found] == [(1, "SN0010", 1)]
    both = alarms.search_alarms(open_rows, devices).collect()
    assert [(r.alarm_id, r.device_sn, r.position) for r in both] == [(2, None, 1), (1, "SN0010", 2)]
