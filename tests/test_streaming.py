"""The ingest stream survives a restart and a replayed batch without changing its results."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from conftest import envelopes, utc
from wattline.plans import alarms as alarm_jobs
from wattline.plans import ingest as ingest_jobs
from wattline.plans.base import Fleet
from wattline.streaming import ingest as stream


def land(messages, folder: str, parts: range, files: int = 4) -> None:
    """Writes the messages as files of consecutive seq ranges, oldest first."""
    bounds = messages.agg(F.min("seq"), F.max("seq")).first()
    step = (bounds[1] - bounds[0]) // files + 1
    for i in parts:
        lo = bounds[0] + i * step
        path = os.path.join(folder, f"part{i:04d}")
        messages.filter((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1).write.parquet(path)
        for root, _, names in os.walk(path):
            for name in names:
                os.utime(os.path.join(root, name), (1_000_000 + i, 1_000_000 + i))


def same(a, b) -> bool:
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_and_replay(spark, odd_dir):
    fleet = Fleet(spark, odd_dir)
    base = tempfile.mkdtemp(prefix="stream-")
    landing, store_root, ckpt = (os.path.join(base, n) for n in ("landing", "store", "checkpoint"))
    land(fleet.messages, landing, range(0, 2))
    # Commands sent after the first half's last message are logged before the second run.
    last = spark.read.parquet(f"{landing}/*").agg(F.max("received_at").alias("last"))
    early = fleet.rpc_log.join(F.broadcast(last), F.col("created_at") <= F.col("last")).drop("last")
    assert early.count() < fleet.rpc_log.count()
    stream.start_ingest_stream(spark, f"{landing}/*", store_root, ckpt, fleet.devices,
                               early).awaitTermination()
    land(fleet.messages, landing, range(2, 4))
    stream.start_ingest_stream(spark, f"{landing}/*", store_root, ckpt, fleet.devices,
                               fleet.rpc_log).awaitTermination()
    want_open = alarm_jobs.ingest_alarm_lifecycle(spark, odd_dir)
    want_archive = alarm_jobs.archive_alarm_episodes(spark, odd_dir)
    assert same(stream.open_alarms_table(spark, store_root), want_open)
    assert same(stream.archive_table(spark, store_root), want_archive)
    assert same(stream.snapshot_table(spark, store_root), ingest_jobs.ingest_realtime_snapshot(spark, odd_dir))
    # Replaying the first batch changes nothing.
    first = spark.read.parquet(os.path.join(landing, "part0000"))
    stream.IngestBatch(spark, store_root, fleet.devices, fleet.rpc_log).apply(first)
    assert same(stream.archive_table(spark, store_root), want_archive)
    assert same(stream.history_table(spark, store_root), ingest_jobs.ingest_energy_history(spark, odd_dir))
    assert same(stream.rpc_log_table(spark, store_root, fleet.rpc_log), ingest_jobs.settle_rpc_commands(spark, odd_dir))


def test_copies_and_late_reports_in_a_later_batch(spark, tmp_path):
    """Made-up messages: a raise is sent twice, and device 9 reports before its alarm but lands after it."""
    raised = (1, "devices/1/alarm", '{"code": 5}', utc(2026, 1, 1, 1))
    broken = (2, "devices/1/alarm", '{"code": "x"}', utc(2026, 1, 1, 1))
    unknown = (4, "devices/9/alarm", '{"code": 7}', utc(2026, 1, 1, 3))
    stays = (5, "devices/8/alarm", '{"code": 7}', utc(2026, 1, 1, 3))
    report = (6, "devices/9/realtime", '{"soc": 50}', utc(2026, 1, 1, 2))
    devices = spark.createDataFrame([(1, "SN1")], "id bigint, device_sn string")
    root = str(tmp_path)
    stream.run_batch_ingest(spark, envelopes(spark, [raised, broken, unknown, stays]), root, devices)
    assert {r.seq for r in stream.quarantine_table(spark, root).collect()} == {2, 4, 5}
    for _ in range(2):  # the second time is a replay
        stream.run_batch_ingest(spark, envelopes(spark, [raised, broken, report]), root, devices)
        assert {r.alarm_id: r.repeat_count for r in stream.open_alarms_table(spark, root).collect()} == {1: 1, 4: 1}
        assert sorted((r.seq, r.reason) for r in stream.quarantine_table(spark, root).collect()) == [
            (2, "value"), (5, "unknown_device")]


def test_alarms_are_the_same_wherever_batches_are_cut(spark, tmp_path):
    """Made-up alarms whose arrival times run against seq order, over several keys and months."""
    choice = random.Random(12)
    rows = []
    for seq in range(60):
        at = utc(2026, 1, 1) + dt.timedelta(days=choice.randint(0, 50), minutes=choice.randint(0, 9))
        clear = ', "status": "cleared"' if choice.random() < 0.4 else ""
        rows.append((seq, f"devices/{choice.randint(1, 2)}/alarm", f'{{"code": {choice.randint(1, 2)}, "remark": "{seq}"{clear}}}', at))
    devices = spark.createDataFrame([(1, "SN1"), (2, "SN2")], "id bigint, device_sn string")

    def outcome(name: str, cuts: list[int]) -> tuple:
        root = str(tmp_path / name)
        for first, last in zip([0, *cuts], [*cuts, len(rows)], strict=True):
            stream.run_batch_ingest(spark, envelopes(spark, rows[first:last]), root, devices)
        return tuple(sorted(map(str, table(spark, root).collect())) for table in (stream.open_alarms_table, stream.archive_table))

    whole = outcome("whole", [])
    assert len(whole[0]) + len(whole[1]) > 10
    assert outcome("halves", [30]) == whole
    assert outcome("parts", [7, 8, 31, 50]) == whole


def test_raise_that_lands_before_an_earlier_clear(spark, tmp_path):
    """Made-up: the clear arrived first and landed second, so the alarm stays open."""
    rows = [(1, "devices/1/alarm", '{"code": 5}', utc(2026, 1, 1, 12, 5)),
            (2, "devices/1/alarm", '{"code": 5, "status": "cleared"}', utc(2026, 1, 1, 12, 1))]
    devices = spark.createDataFrame([(1, "SN1")], "id bigint, device_sn string")
    for row in rows:
        stream.run_batch_ingest(spark, envelopes(spark, [row]), str(tmp_path), devices)
    assert stream.open_alarms_table(spark, str(tmp_path)).count() == 1


def test_a_batch_is_read_once(spark, tmp_path):
    """Made-up messages that count how often they are read."""
    reads = spark.sparkContext.accumulator(0)
    rows = [(seq, f"devices/1/{kind}", body, utc(2026, 1, 1, 1)) for seq, (kind, body) in enumerate(
        [("realtime", '{"soc": 50}'), ("history", "{}"), ("alarm", '{"code": 5}'), ("para", "{}"), ("alarm", "broken")])]

    def counted(row):
        reads.add(1)
        return row

    devices = spark.createDataFrame([(1, "SN1")], "id bigint, device_sn string")
    landed = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), envelopes(spark, rows).schema)
    stream.run_batch_ingest(spark, landed, str(tmp_path), devices)
    assert stream.snapshot_table(spark, str(tmp_path)).count() == 1
    assert reads.value == len(rows)
