"""Fleet views against plain pandas over the same Spark-derived base tables."""

from __future__ import annotations


import pandas as pd

from wattline.plans import alarms as alarm_jobs
from wattline.plans import fleet as fleet_jobs
from wattline.plans import ingest as ingest_jobs
from wattline.plans.base import Fleet

AS_OF = pd.Timestamp("2026-06-30T12:00:00")
WINDOW = pd.Timedelta(seconds=fleet_jobs.FRESH_SECS)


def frames(spark, folder):
    fleet = Fleet(spark, folder)
    return (fleet.devices.toPandas(), ingest_jobs.register_devices(spark, folder).toPandas(),
            ingest_jobs.ingest_realtime_snapshot(spark, folder).toPandas())


def online(updated_at: pd.Series) -> pd.Series:
    return updated_at.notna() & (updated_at >= AS_OF - WINDOW)


def test_online_status_and_summary(spark, odd_dir):
    _, registered, snap = frames(spark, odd_dir)
    want = registered[["id"]].rename(columns={"id": "device_id"}).merge(
        snap[["device_id", "updated_at"]], on="device_id", how="left")
    want["online"] = online(want.updated_at)
    got = fleet_jobs.device_online_status(spark, odd_dir).toPandas()
    merged = got.merge(want, on="device_id", suffixes=("", "_want"))
    assert len(got) == len(want) == len(merged)
    assert (merged.online == merged.online_want).all()
    summary = fleet_jobs.online_summary(spark, odd_dir).first()
    assert (summary.total_devices, summary.online_devices, summary.offline_devices) == \
        (len(want), int(want.online.sum()), len(want) - int(want.online.sum()))


def test_owner_views(spark, odd_dir):
    devices, _, snap = frames(spark, odd_dir)
    owned = devices[devices.user_id.notna()][["user_id", "id", "device_sn"]].rename(columns={"id": "device_id"})
    rows = owned.merge(snap, on="device_id")
    got = fleet_jobs.owner_realtime(spark, odd_dir).toPandas()
    assert len(got) == len(rows)
    want = rows.sort_values(["user_id", "updated_at", "device_id"], ascending=[True, False, True])
    want["position"] = want.groupby("user_id").cumcount() + 1
    check = got.merge(want[["user_id", "device_id", "position"]], on=["user_id", "device_id"],
                      suffixes=("", "_want"))
    assert (check.position == check.position_want).all()
    newest = fleet_jobs.newest_reading_by_owner(spark, odd_dir).toPandas().set_index("user_id")
    first = want.groupby("user_id").head(1).set_index("user_id")
    assert sorted(newest.index) == sorted(first.index)
    assert (newest.loc[first.index, "device_id"] == first.device_id).all()


def test_health_overview_counts(spark, odd_dir):
    _, registered, snap = frames(spark, odd_dir)
    alarms = alarm_jobs.ingest_alarm_lifecycle(spark, odd_dir).toPandas()
    settled = ingest_jobs.settle_rpc_commands(spark, odd_dir).toPandas()
    got = fleet_jobs.device_health_overview(spark, odd_dir).toPandas().set_index("device_id")
    assert sorted(got.index) == sorted(registered.id)
    open_counts = alarms.groupby("device_id").size()
    critical = alarms[alarms.level == "critical"].groupby("device_id").size()
    pending = settled[settled.status == "pending"].groupby("device_id").size()
    for device_id, row in got.iterrows():
        assert row.open_alarms == open_counts.get(device_id, 0)
        assert row.critical_alarms == critical.get(device_id, 0)
        assert row.pending_commands == pending.get(device_id, 0)


def test_serial_lookups(spark, odd_dir):
    devices, _, snap = frames(spark, odd_dir)
    faulty = devices[devices.status == "fault"].id
    got = fleet_jobs.realtime_by_serial(spark, odd_dir).toPandas()
    assert sorted(got.device_id) == sorted(set(faulty) & set(snap.device_id))
    params = ingest_jobs.ingest_device_params(spark, odd_dir).toPandas()
    listed = devices[devices.model == "HX-10K"].id
    got = fleet_jobs.params_by_serial(spark, odd_dir).toPandas()
    assert sorted(got.device_id) == sorted(set(listed) & set(params.device_id))
