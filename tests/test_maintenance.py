"""Maintenance jobs write their tables and report counts that agree with the queries."""

from __future__ import annotations

import os
import tempfile

from wattline.plans import accounts as account_jobs
from wattline.plans import alarms as alarm_jobs
from wattline.plans import catalog as catalog_jobs
from wattline.plans import commands as command_jobs
from wattline.plans import maintenance


def test_jobs_write_and_report(spark, small_dir):
    out = tempfile.mkdtemp(prefix="maintenance-")
    read = lambda t: spark.read.parquet(os.path.join(out, t))

    r = maintenance.expire_alarm_history_job(spark, small_dir, out, "2026-06-30T23:59:59Z", 90)
    kept = alarm_jobs.expire_alarm_history(spark, small_dir).count()
    assert read("alarm_history").count() == kept
    assert r["deleted"] == alarm_jobs.archive_alarm_episodes(spark, small_dir).count() - kept

    r = maintenance.purge_all_job(spark, small_dir, out)
    counts = {x.table_name: x.deleted for x in command_jobs.purge_all_counts(spark, small_dir).collect()}
    assert r == counts and read("rpc_log").count() == 0 and "status" in read("rpc_log").columns

    r = maintenance.publish_firmware_job(spark, small_dir, out)
    published = catalog_jobs.publish_firmware(spark, small_dir).count()
    assert r["published"] == published
    catalog = spark.read.parquet(os.path.join(small_dir, "firmware_files.parquet"))
    assert read("firmware_files").count() == catalog.count() + published
    assert read("firmware_files").select("id").distinct().count() == catalog.count() + published

    r = maintenance.admit_staff_commands_job(spark, small_dir, out)
    assert r["logged"] == command_jobs.rpc_outbox_messages(spark, small_dir).count()
    assert read("rpc_outbox").count() == r["logged"]

    r = maintenance.audit_signups_job(spark, small_dir, out)
    accepted = account_jobs.audit_signups(spark, small_dir).filter("outcome = 'accepted'").count()
    assert r["accepted"] == accepted

    r = maintenance.apply_ownership_job(spark, small_dir, out)
    changes = account_jobs.apply_ownership_requests(spark, small_dir).groupBy().sum("changes").first()[0]
    assert r["changes"] == (changes or 0)
    assert read("devices").count() == spark.read.parquet(os.path.join(small_dir, "devices.parquet")).count()

    r = maintenance.write_history_job(spark, small_dir, out)
    assert r["months"] == read("history_energy").select("ts_month").distinct().count()


def test_quarantine_jobs_move_rows(spark, odd_dir, tmp_path):
    devices = spark.read.parquet(f"{odd_dir}/devices.parquet")
    maintenance.quarantine_orphans_job(spark, odd_dir, str(tmp_path / "orphans"))
    kept = spark.read.parquet(str(tmp_path / "orphans" / "devices"))
    orphans = spark.read.parquet(str(tmp_path / "orphans" / "quarantine")).filter("child_table = 'devices'")
    assert kept.count() + orphans.select("child_id").distinct().count() == devices.select("id").count()
    assert kept.join(orphans, kept["id"] == orphans["child_id"]).isEmpty()
    moved = maintenance.quarantine_broken_rows_job(spark, odd_dir, str(tmp_path / "broken"))
    for table, n in moved.items():
        out = str(tmp_path / "broken")
        assert spark.read.parquet(f"{out}/{table}_quarantine").count() == n
        assert spark.read.parquet(f"{out}/{table}").count() + n == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
