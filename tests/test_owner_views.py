"""Per-owner numbered views and acknowledgements against pandas."""

from __future__ import annotations

import pandas as pd

from wattline.plans import alarms as alarm_jobs
from wattline.plans import energy as energy_jobs


def owned(folder):
    devices = pd.read_parquet(f"{folder}/devices.parquet")
    return devices[devices.user_id.notna()][["user_id", "id"]].rename(columns={"id": "device_id"}).astype(
        {"user_id": "int64"})


def numbered(rows: pd.DataFrame, keys: list[str], ascending: list[bool]) -> pd.DataFrame:
    rows = rows.sort_values(["user_id", *keys], ascending=[True, *ascending])
    rows["want"] = rows.groupby("user_id").cumcount() + 1
    return rows


def check(got: pd.DataFrame, want: pd.DataFrame, key: list[str]):
    merged = got.merge(want[key + ["want"]], on=key)
    assert len(merged) == len(got) == len(want)
    assert (merged.position == merged.want).all()


def test_owner_alarm_views(spark, odd_dir):
    own = owned(odd_dir)
    alarms = alarm_jobs.ingest_alarm_lifecycle(spark, odd_dir).toPandas()
    want = numbered(alarms.merge(own, on="device_id"), ["first_triggered_at", "alarm_id"], [False, True])
    check(alarm_jobs.owner_open_alarms(spark, odd_dir).toPandas(), want, ["user_id", "alarm_id"])
    archive = alarm_jobs.archive_alarm_episodes(spark, odd_dir).toPandas()
    want = numbered(archive.merge(own, on="device_id"), ["first_triggered_at", "alarm_id"], [False, True])
    check(alarm_jobs.owner_alarm_history(spark, odd_dir).toPandas(), want, ["user_id", "alarm_id"])


def test_owner_energy(spark, odd_dir):
    own = owned(odd_dir)
    rollup = energy_jobs.energy_rollup_month_daily(spark, odd_dir).toPandas()
    want = numbered(rollup.merge(own, on="device_id"), ["day", "device_id"], [False, True])
    got = energy_jobs.owner_energy_rollup(spark, odd_dir).toPandas()
    check(got, want, ["user_id", "device_id", "day"])


def test_ack_by_device(spark, odd_dir):
    devices = pd.read_parquet(f"{odd_dir}/devices.parquet")[["id", "device_sn"]].rename(columns={"id": "device_id"})
    alarms = alarm_jobs.ingest_alarm_lifecycle(spark, odd_dir).toPandas()
    requests = alarms[alarms.level == "major"].merge(devices, on="device_id")[["device_sn", "code"]]
    hit = requests.merge(devices, on="device_sn")[["device_id", "code"]].drop_duplicates()
    hit["hit"] = True
    want = alarms.merge(hit, on=["device_id", "code"], how="left")
    want["changed"] = want.hit.notna() & ~want.ack.astype(bool)
    got = alarm_jobs.ack_alarms_by_device(spark, odd_dir).toPandas()
    merged = got.merge(want[["alarm_id", "changed"]], on="alarm_id", suffixes=("", "_want"))
    assert len(merged) == len(alarms)
    assert (merged.changed == merged.changed_want).all()
    assert (merged[merged.changed].ack_by == "ops").all()
    assert alarm_jobs.archive_critical_alarms(spark, odd_dir).count() == 0
