"""Outages, onset readings, hand-overs, drift, rollout and totals against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pandas as pd

from conftest import utc
from wattline.operators.parameters import setting_drift
from wattline.operators.quality import rule_report, with_broken_rules
from wattline.operators.timeline import device_outages, readings_before
from wattline.plans import accounts as account_jobs
from wattline.plans import alarms as alarm_jobs
from wattline.plans import catalog as catalog_jobs
from wattline.plans import energy as energy_jobs
from wattline.plans import fleet as fleet_jobs
from wattline.plans import ingest as ingest_jobs
from wattline.plans import totals as total_jobs


def test_outages_equal_a_scan_of_each_device(spark, odd_dir):
    readings = ingest_jobs.normalize_realtime(spark, odd_dir).toPandas()
    as_of = pd.Timestamp("2026-06-30T12:00:00")
    want = set()
    for device, group in readings[readings.received_at <= as_of].groupby("device_id"):
        times = sorted(set(group.received_at))
        for at, back in zip(times, times[1:] + [None], strict=True):
            silent = (back or as_of) - at
            if silent > pd.Timedelta(seconds=86400):
                want.add((device, at, back, silent // pd.Timedelta(seconds=1)))
    got = {(r.device_id, pd.Timestamp(r.last_seen_at), r.back_at and pd.Timestamp(r.back_at), r.outage_secs)
           for r in fleet_jobs.device_outages(spark, odd_dir).collect()}
    assert got == want and want


def test_outage_must_be_longer_than_the_limit(spark):
    rows = [(1, utc(2026, 1, 1, 0, 0, 0)), (1, utc(2026, 1, 1, 0, 1, 0)), (1, utc(2026, 1, 1, 0, 2, 0, 1))]
    got = device_outages(spark.createDataFrame(rows, "device_id bigint, received_at timestamp"),
                         "2026-01-01T00:03:00Z", 60).collect()
    assert [(r.last_seen_at.minute, r.outage_secs) for r in got] == [(1, 60)]


def test_onset_readings_equal_a_scan_of_each_device(spark, odd_dir):
    readings = ingest_jobs.normalize_realtime(spark, odd_dir).toPandas()
    events = ingest_jobs.normalize_alarm_events(spark, odd_dir).toPandas().set_index("seq")
    by_device = {d: sorted(zip(g.received_at, g.seq, g.soc, strict=True)) for d, g in readings.groupby("device_id")}
    got = alarm_jobs.alarm_onset_readings(spark, odd_dir).collect()
    episodes = alarm_jobs.ingest_alarm_lifecycle(spark, odd_dir).count() + alarm_jobs.archive_alarm_episodes(spark, odd_dir).count()
    assert len(got) == len({r.alarm_id for r in got}) == episodes
    for row in got:
        raised = (events.received_at[row.alarm_id], row.alarm_id)
        earlier = [r for r in by_device.get(row.device_id, []) if r[:2] < raised]
        assert (row.reading_seq, row.soc) == ((earlier[-1][1], earlier[-1][2]) if earlier else (None, None))


def test_reading_before_crosses_quiet_hours(spark):
    readings = spark.createDataFrame([(1, utc(2026, 1, 1), 1, 50), (1, utc(2026, 1, 3, 5), 4, 60)],
                                     "device_id bigint, received_at timestamp, seq bigint, soc int")
    events = spark.createDataFrame([(2, 1, utc(2026, 1, 2), 2), (3, 2, utc(2026, 1, 2), 3), (5, 1, utc(2026, 1, 3, 5), 5)],
                                   "event_id bigint, device_id bigint, received_at timestamp, seq bigint")
    got = {r.event_id: r.reading and r.reading.soc for r in readings_before(events, readings, ["soc"]).collect()}
    assert got == {2: 50, 3: None, 5: 60}


def test_flapping_keys(spark, odd_dir):
    archive = alarm_jobs.archive_alarm_episodes(spark, odd_dir).toPandas()
    want = Counter(zip(archive.device_id, archive.alarm_type, archive.code, archive.archived_at.dt.date, strict=True))
    got = {(r.device_id, r.alarm_type, r.code, r.day): r.cycles for r in alarm_jobs.alarm_flapping_keys(spark, odd_dir).collect()}
    assert got == {key: n for key, n in want.items() if n > 1}


def test_bind_history_replays_to_the_final_owners(spark, odd_dir):
    history = account_jobs.bind_history_by_device(spark, odd_dir).toPandas().sort_values(["device_id", "change_no"])
    final = {r.id: r for r in account_jobs.apply_ownership_requests(spark, odd_dir).collect()}
    devices = {r.id: r.user_id for r in spark.read.parquet(f"{odd_dir}/devices.parquet").collect()}
    assert len(history) == sum(r.changes for r in final.values()) > 0
    for device, rows in history.groupby("device_id"):
        owner = devices[device]
        for number, row in enumerate(rows.itertuples(), 1):
            assert row.change_no == number
            assert (None if pd.isna(row.old_user_id) else row.old_user_id) == owner
            owner = None if pd.isna(row.new_user_id) else row.new_user_id
        assert owner == final[device].user_id


def test_setting_drift_outcomes(spark):
    confirmed, later = utc(2026, 1, 2), utc(2026, 1, 3)
    commands = [("limit", "300.0"), ("mode", "Eco "), ("mode2", "eco"), ("gone", "1"), ("off", "1"), ("list", "[1,2]"), ("blank", " 5")]
    settled = spark.createDataFrame(
        [(i, 1, name, value, "success", confirmed) for i, (name, value) in enumerate(commands)]
        + [(90, 1, "limit", "7", "failed", later), (91, 2, "limit", "1", "success", later), (92, 3, "limit", "1", "success", later)],
        "id bigint, device_id bigint, para_name string, para_value string, status string, confirmed_at timestamp")
    document = json.dumps({"para": {"limit": 300, "mode": "Eco", "mode2": "eco", "off": None, "list": [1, 2], "blank": 5}})
    params = spark.createDataFrame([(1, document, confirmed), (2, document, confirmed)],
                                   "device_id bigint, para string, updated_at timestamp")
    got = {(r.device_id, r.para_name): (r.reported, r.outcome) for r in setting_drift(settled, params).collect()}
    assert got == {
        (1, "limit"): ("300", "applied"), (1, "mode"): ("Eco", "differs"), (1, "mode2"): ("eco", "applied"),
        (1, "gone"): (None, "missing"), (1, "off"): (None, "missing"), (1, "list"): ("[1,2]", "applied"),
        (1, "blank"): ("5", "differs"), (2, "limit"): ("300", "no_report"), (3, "limit"): (None, "no_report")}


def test_settings_are_numbers_of_any_size(spark):
    """Pairs of what was set and what the device reports."""
    pairs = [("1e25", "1e25", True), ("10000000000000000000000000", "1E+25", True), ("1e-20", "2e-20", False), ("0.00", "-0", True),
             ("-5.50", "-5.5", True), ("5", "-5", False), ("+.5e1", "5", True), ("1e400", "1", False), ("12", "120", False), ("0.012", "1.2e-2", True)]
    settled = spark.createDataFrame([(i, 1, f"p{i}", value, "success", utc(2026, 1, 2)) for i, (value, _, _) in enumerate(pairs)],
                                    "id bigint, device_id bigint, para_name string, para_value string, status string, confirmed_at timestamp")
    document = '{"para": {' + ", ".join(f'"p{i}": {reported}' for i, (_, reported, _) in enumerate(pairs)) + "}}"
    params = spark.createDataFrame([(1, document, utc(2026, 1, 2))], "device_id bigint, para string, updated_at timestamp")
    got = {r.para_name: r.outcome for r in setting_drift(settled, params).collect()}
    assert got == {f"p{i}": "applied" if same else "differs" for i, (_, _, same) in enumerate(pairs)}


def test_rollout_counts_each_device_once(spark, odd_dir):
    latest = {r.seq: r for r in catalog_jobs.latest_firmware_per_check(spark, odd_dir).collect()}
    checks = spark.read.parquet(f"{odd_dir}/firmware_checks.parquet").filter("device_sn is not null").collect()
    serials = {r.id: r.device_sn for r in spark.read.parquet(f"{odd_dir}/devices.parquet").collect()}
    target, stated = {}, defaultdict(list)
    for c in sorted(checks, key=lambda c: (c.checked_at, c.seq)):
        if c.seq in latest:
            target[c.device_sn] = latest[c.seq]
        if c.current_version is not None:
            stated[c.device_sn].append((c.checked_at, 0, c.seq, c.current_version))
    for r in spark.read.parquet(f"{odd_dir}/firmware_reports.parquet").collect():
        if r.firmware_version is not None and r.device_id in serials:
            stated[serials[r.device_id]].append((r.reported_at, 1, r.seq, r.firmware_version))
    devices = Counter(t.firmware_id for t in target.values())
    updated = Counter(t.firmware_id for sn, t in target.items() if stated[sn] and max(stated[sn])[3].strip() == t.latest_version)
    got = {r.firmware_id: (r.devices, r.updated) for r in catalog_jobs.firmware_rollout_progress(spark, odd_dir).collect()}
    assert got == {i: (n, updated[i]) for i, n in devices.items()} and got


def test_totals_equal_the_last_positions(spark, odd_dir):
    got = {(r.list, r.user_id): r.total for r in total_jobs.result_total(spark, odd_dir).collect()}
    fleet_lists = {"fleet_alarm_search": alarm_jobs.fleet_alarm_search, "list_firmware": catalog_jobs.list_firmware,
                   "search_firmware_audit": catalog_jobs.search_firmware_audit}
    for name, job in fleet_lists.items():
        assert got[name, None] == job(spark, odd_dir).count()
    personal = {"owner_devices": fleet_jobs.owner_devices, "owner_realtime": fleet_jobs.owner_realtime,
                "owner_open_alarms": alarm_jobs.owner_open_alarms, "owner_alarm_history": alarm_jobs.owner_alarm_history,
                "owner_energy_rollup": energy_jobs.owner_energy_rollup}
    for name, job in personal.items():
        last = {r.user_id: r[1] for r in job(spark, odd_dir).groupBy("user_id").agg({"position": "max"}).collect()}
        assert {user: n for (which, user), n in got.items() if which == name and n} == last


def test_rules_count_every_copy_of_a_repeated_value(spark):
    users = spark.createDataFrame([(1, "ann", "a@x"), (2, "ann", "b@x"), (3, None, None), (4, None, "B@x")],
                                  "id bigint, username string, email string")
    got = {r.rule: (r.checked, r.broken) for r in rule_report(users, "users").collect()}
    assert got == {"username": (4, 2), "email": (4, 0)}
    broken = {r.id: r.broken for r in with_broken_rules(users, "users").collect()}
    assert broken == {1: ["username"], 2: ["username"], 3: [], 4: []}
    assert {r.rule: (r.checked, r.broken) for r in rule_report(users.limit(0), "users").collect()} == {
        "username": (0, 0), "email": (0, 0)}


def test_all_rules_are_reported(spark, odd_dir):
    report = total_jobs.validate_rows(spark, odd_dir).toPandas().set_index(["table_name", "rule"])
    assert len(report) == 16
    files = spark.read.parquet(f"{odd_dir}/firmware_files.parquet").toPandas()
    assert report.loc[("firmware_files", "file_size"), "broken"] == (files.file_size <= 0).sum()
    assert report.loc[("firmware_files", "unique"), "broken"] == files.dropna(subset=["device_type", "version"]).duplicated(
        ["device_type", "version"], keep=False).sum()
