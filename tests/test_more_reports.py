"""More jobs against pandas over the same Spark-derived inputs."""

from __future__ import annotations

import math

import pandas as pd

from wattline.plans import alarms as alarm_jobs
from wattline.plans import commands as command_jobs
from wattline.plans import fleet as fleet_jobs
from wattline.plans import ingest as ingest_jobs


def test_sketches_within_their_bounds(spark, odd_dir):
    readings = ingest_jobs.normalize_realtime(spark, odd_dir).toPandas()
    readings["day"] = readings.received_at.dt.date
    exact = readings.groupby("day").device_id.nunique()
    approx = fleet_jobs.approx_daily_reporting_devices(spark, odd_dir).toPandas().set_index("day")
    approx = approx.reindex(exact.index)
    assert approx.readings.tolist() == readings.groupby("day").size().reindex(exact.index).tolist()
    errors = (approx.devices - exact).abs() / exact
    assert errors.max() <= 0.10 and (errors <= 0.05).mean() >= 0.95
    pct = fleet_jobs.soc_percentiles_by_day(spark, odd_dir).toPandas().set_index("day")
    for day, group in readings.groupby("day"):
        soc = sorted(group.soc)
        n = len(soc)
        for col, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            target = math.ceil(q * n)
            value = pct.loc[day, col]
            lo = sum(v < value for v in soc) + 1
            hi = sum(v <= value for v in soc)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (day, col)


def test_alarm_statistics(spark, odd_dir):
    events = ingest_jobs.normalize_alarm_events(spark, odd_dir).toPandas()
    raises = events[~events.is_clear]
    grouped = raises.groupby(["alarm_type", "code"]).agg(raises=("seq", "size"), devices=("device_id", "nunique"))
    grouped = grouped.reset_index().sort_values(["raises", "alarm_type", "code"],
                                                ascending=[False, True, True]).head(20)
    top = alarm_jobs.top_alarm_codes(spark, odd_dir).toPandas().sort_values("rank")
    assert top[["alarm_type", "code", "raises", "devices"]].values.tolist() == \
        grouped[["alarm_type", "code", "raises", "devices"]].values.tolist()
    assert top["rank"].tolist() == list(range(1, len(top) + 1))
    archive = alarm_jobs.archive_alarm_episodes(spark, odd_dir).toPandas()
    by_level = alarm_jobs.alarm_duration_by_level(spark, odd_dir).toPandas().set_index("level")
    for level, g in archive.groupby("level"):
        row = by_level.loc[level]
        assert (row.episodes, row.raises, row.max_duration_secs, row.negative_durations) == \
            (len(g), g.repeat_count.sum(), g.duration_secs.max(), (g.duration_secs < 0).sum())
        assert abs(row.mean_duration_secs - g.duration_secs.mean()) < 1e-9


def test_last_seen_equals_snapshot(spark, odd_dir):
    seen = ingest_jobs.device_last_seen(spark, odd_dir).toPandas().set_index("device_id")
    snap = ingest_jobs.ingest_realtime_snapshot(spark, odd_dir).toPandas().set_index("device_id")
    assert sorted(seen.index) == sorted(snap.index)
    assert (seen.last_seen == snap.loc[seen.index, "updated_at"]).all()


def test_command_search_and_cascade(spark, odd_dir):
    settled = ingest_jobs.settle_rpc_commands(spark, odd_dir).toPandas()
    devices = pd.read_parquet(f"{odd_dir}/devices.parquet")
    want = settled[settled.status == "failed"].merge(
        devices[["id", "device_sn"]].rename(columns={"id": "device_id"}), on="device_id")
    want = want.sort_values(["created_at", "id"], ascending=[False, True])
    got = command_jobs.rpc_log_search(spark, odd_dir).toPandas().sort_values("position")
    assert got.id.tolist() == want.id.tolist()
    assert got.position.tolist() == list(range(1, len(got) + 1))
    retired = set(devices[devices.status == "retired"].id)
    report = fleet_jobs.cascade_delete_devices(spark, odd_dir).toPandas().set_index("table_name")
    assert report.loc["devices", "deleted"] == len(retired)
    assert report.loc["rpc_log", "deleted"] == settled.device_id.isin(retired).sum()
    alarms = alarm_jobs.ingest_alarm_lifecycle(spark, odd_dir).toPandas()
    assert report.loc["alarms", "nulled"] == alarms.device_id.isin(retired).sum()
    assert report.loc["alarm_history", ["deleted", "nulled"]].tolist() == [0, 0]
