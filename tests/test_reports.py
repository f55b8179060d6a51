"""Reports checked against plain Python over the same inputs."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq

from model import FleetModel, route
from wattline.plans import commands as command_jobs
from wattline.plans import ingest as ingest_jobs


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def test_quality_report_matches_python(spark, odd_dir):
    messages = load(odd_dir, "messages")
    model = FleetModel(load(odd_dir, "devices")).run(messages)
    rows = defaultdict(int)
    first = {}
    for m in messages:
        rows[m["seq"]] += 1
        first.setdefault(m["seq"], m)
    seen_content = {}
    for m in sorted(first.values(), key=lambda m: (m["received_at"], m["seq"])):
        seen_content.setdefault((m["topic"], m["payload"]), m["seq"])
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for seq, m in first.items():
        r = route(m["topic"])
        key = (m["received_at"].date(), r[0] if r else "unrouted")
        cell = want[key]
        cell[0] += rows[seq]
        cell[1] += 1
        cell[2] += rows[seq] - 1
        cell[3] += seen_content[(m["topic"], m["payload"])] != seq
        cell[4] += seq in model.quarantine
    got = {(r.day, r.kind): [r.rows, r.messages, r.replays, r.redeliveries, r.quarantined]
           for r in ingest_jobs.ingest_quality_report(spark, odd_dir).collect()}
    assert got == dict(want)


def test_command_reports(spark, odd_dir):
    settled = {r.id: r for r in ingest_jobs.settle_rpc_commands(spark, odd_dir).collect()}
    latency = {r.para_name: r for r in command_jobs.command_ack_latency(spark, odd_dir).collect()}
    by_name = defaultdict(list)
    for r in settled.values():
        by_name[r.para_name].append(r)
    assert set(latency) == set(by_name)
    for name, rows in by_name.items():
        got = latency[name]
        assert got.commands == len(rows)
        assert got.pending == sum(r.status == "pending" for r in rows)
        assert got.succeeded == sum(r.status == "success" for r in rows)
        assert got.failed == len(rows) - got.pending - got.succeeded
        waits = [(r.confirmed_at - r.created_at).total_seconds() for r in rows if r.confirmed_at]
        if waits:
            assert abs(got.mean_latency_secs - sum(waits) / len(waits)) < 1e-6
            assert abs(got.max_latency_secs - max(waits)) < 1e-6
        else:
            assert got.mean_latency_secs is None
    acks = {r.seq: r for r in ingest_jobs.normalize_rpc_acks(spark, odd_dir).collect()}
    unmatched = {r.seq: r.reason for r in command_jobs.unmatched_rpc_acks(spark, odd_dir).collect()}
    log = load(odd_dir, "rpc_log")
    serials = {d["id"]: d["device_sn"] for d in load(odd_dir, "devices")}
    confirmed = {(r.confirmed_at, r.request_id) for r in settled.values() if r.confirmed_at}
    for seq, ack in acks.items():
        same = [row for row in log if row["request_id"] == ack.request_id]
        if seq in unmatched:
            if not same:
                assert unmatched[seq] == "no_request"
            elif not any(serials.get(row["device_id"]) == ack.device_sn for row in same):
                assert unmatched[seq] == "serial_mismatch"
            else:
                assert unmatched[seq] == "late_or_repeat"
        else:
            assert (ack.received_at, ack.request_id) in confirmed
