"""Maintenance jobs that write their results and report what they changed.

Each job reads the landed tables of ``data_dir`` and writes the tables it
changes under ``out_dir`` (one ``<table>`` folder each, replaced whole), then
returns the counts it reports. Inputs and outputs are different folders, so a
job never overwrites what it is reading; promoting the output is a rename the
caller owns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import accounts, commands, firmware, ownership, quality, retention
from wattline.operators.ingest import distinct_messages
from wattline.plans.alarms import retired_serials
from wattline.plans.base import Fleet


def _write(df: DataFrame, out_dir: str, table: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{out_dir.rstrip('/')}/{table}")


def expire_alarm_history_job(spark: SparkSession, data_dir: str, out_dir: str, as_of, days: int = 90) -> dict:
    """Writes the archive without expired episodes, by archive month, and reports
    the number deleted. Months with no surviving rows are simply absent, so no
    emptied partition is left behind."""
    archive = Fleet(spark, data_dir).archive.checkpoint(eager=True)
    kept = retention.expire_alarm_history(archive, as_of, days)
    _write(kept.withColumn("archive_month", F.trunc(F.to_date("archived_at"), "month")), out_dir,
           "alarm_history", "archive_month")
    return {"deleted": archive.count() - kept.count()}


def expire_rpc_log_job(spark: SparkSession, data_dir: str, out_dir: str, as_of, days: int = 30) -> dict:
    """Writes the command log without commands past retention and reports the number deleted."""
    log = Fleet(spark, data_dir).rpc_log
    kept = retention.expire_rpc_log(log, as_of, days)
    _write(kept, out_dir, "rpc_log")
    return {"deleted": log.count() - kept.count()}


def expire_codes_job(spark: SparkSession, data_dir: str, out_dir: str, as_of) -> dict:
    """Writes the sign-up codes without expired or used ones and reports the number deleted."""
    codes = Fleet(spark, data_dir).table("email_codes")
    kept = retention.expire_codes(codes, as_of)
    _write(kept, out_dir, "email_codes")
    return {"deleted": codes.count() - kept.count()}


def purge_retired_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Deletes the archived alarms and commands of retired devices."""
    fleet = Fleet(spark, data_dir)
    serials = retired_serials(fleet.devices)
    archive = fleet.archive.checkpoint(eager=True)
    kept_archive = retention.purge_by_serial(archive, fleet.devices, serials)
    kept_log = retention.purge_by_serial(fleet.rpc_log, fleet.devices, serials)
    _write(kept_archive, out_dir, "alarm_history")
    _write(kept_log, out_dir, "rpc_log")
    return {"alarm_history": archive.count() - kept_archive.count(),
            "rpc_log": fleet.rpc_log.count() - kept_log.count()}


def purge_all_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Empties the archive and the command log, keeping their schemas."""
    fleet = Fleet(spark, data_dir)
    tables = {"alarm_history": fleet.archive, "rpc_log": fleet.rpc_log}
    counts = {r.table_name: r.deleted for r in retention.purge_all_counts(tables).collect()}
    for name, df in tables.items():
        _write(retention.emptied(df), out_dir, name)
    return counts


def _with_base(df: DataFrame, table: DataFrame, offset_col: str) -> DataFrame:
    """Adds ``id`` = the greatest id of ``table`` plus ``offset_col`` (a one-row broadcast)."""
    base = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base")).withColumn("_one", F.lit(1))
    return (df.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one")
            .withColumn("id", F.col("_base") + F.col(offset_col)).drop("_one", "_base"))


def publish_firmware_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Appends validated new images to the catalogue and one upload audit row each;
    rejected uploads are written with their reason."""
    fleet = Fleet(spark, data_dir)
    catalog, audit = fleet.table("firmware_files"), fleet.table("firmware_audit")
    uploads = fleet.table("firmware_uploads")
    rows, upload_audit = firmware.publish_firmware(uploads, catalog)
    rows = rows.checkpoint(eager=True)
    new_audit = _with_base(upload_audit, audit, "firmware_id")
    validated = firmware.validate_firmware_uploads(uploads)
    kept = firmware.reject_duplicate_firmware(validated, catalog).select("seq")
    rejected = (validated.join(kept, "seq", "left_anti")
                .select("seq", F.coalesce("reason", F.lit("duplicate")).alias("reason")))
    _write(catalog.unionByName(rows), out_dir, "firmware_files")
    _write(audit.unionByName(new_audit.select(*audit.columns)), out_dir, "firmware_audit")
    _write(rejected, out_dir, "firmware_rejected")
    return {"published": rows.count(), "rejected": rejected.count()}


def delete_firmware_job(spark: SparkSession, data_dir: str, out_dir: str, requests: DataFrame) -> dict:
    """Removes requested images (``id, performed_by, performed_at``) and appends a
    delete audit row for each one found."""
    fleet = Fleet(spark, data_dir)
    catalog, audit = fleet.table("firmware_files"), fleet.table("firmware_audit")
    remaining, removed = firmware.delete_firmware(catalog, requests)
    removed = _with_base(removed.checkpoint(eager=True), audit, "firmware_id")
    _write(remaining, out_dir, "firmware_files")
    _write(audit.unionByName(removed.select(*audit.columns)), out_dir, "firmware_audit")
    return {"deleted": removed.count()}


def set_firmware_status_job(spark: SparkSession, data_dir: str, out_dir: str, moves: dict[str, str],
                            at) -> dict:
    """Writes the catalogue after status changes and reports how many images changed."""
    catalog = Fleet(spark, data_dir).table("firmware_files")
    changes = firmware.status_changes(catalog, moves, at)
    _write(firmware.set_firmware_status(catalog, changes), out_dir, "firmware_files")
    return {"changed": changes.count()}


def admit_staff_commands_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Logs admitted staff commands as pending and writes one outbound message each."""
    fleet = Fleet(spark, data_dir)
    admitted = commands.admit_staff_commands(fleet.table("command_requests"), fleet.table("users"),
                                             fleet.devices, keep_serial=True).checkpoint(eager=True)
    logged = _with_base(commands.logged_commands(admitted).withColumnRenamed("id", "_seq"),
                        fleet.rpc_log, "_seq").drop("_seq")
    _write(fleet.rpc_log.unionByName(logged.select(*fleet.rpc_log.columns)), out_dir, "rpc_log")
    _write(commands.rpc_outbox(admitted), out_dir, "rpc_outbox")
    _write(admitted.drop("_requested_sn"), out_dir, "command_outcomes")
    return {"logged": logged.count()}


def apply_ownership_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Applies bind and unbind requests in order; writes devices and every outcome."""
    fleet = Fleet(spark, data_dir)
    final, outcomes = ownership.apply_ownership_requests(fleet.devices, fleet.table("ownership_requests"))
    owners = final.select("id", F.col("user_id").alias("_owner"), "changes").checkpoint(eager=True)
    devices = fleet.devices.join(owners, "id", "left").withColumn("user_id", F.col("_owner")) \
        .drop("_owner", "changes").select(*fleet.devices.columns)
    _write(devices, out_dir, "devices")
    _write(outcomes, out_dir, "ownership_outcomes")
    return {"changes": owners.agg(F.sum("changes")).first()[0] or 0}


def audit_signups_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Classifies attempts, appends accepted accounts with role 'user' and marks
    their register codes used."""
    fleet = Fleet(spark, data_dir)
    attempts, codes, users = fleet.table("signup_attempts"), fleet.table("email_codes"), fleet.table("users")
    audit = accounts.audit_signups(attempts, codes, users).checkpoint(eager=True)
    accepted = audit.filter(F.col("outcome") == "accepted").join(
        attempts.select("seq", "username", "code", "attempted_at"), "seq")
    new_users = _with_base(accepted.select("seq", "username", "email", F.lit("user").alias("role"),
                                           F.col("attempted_at").alias("created_at")), users, "seq").drop("seq")
    used = accepted.select("email", F.col("code").alias("_code"), F.lit(True).alias("_used"))
    marked = (codes.join(used, (codes.email == used.email) & (codes.code == used._code)
                         & (codes.purpose == accounts.REGISTER), "left")
              .select(codes["*"], "_used").withColumn("used", F.coalesce("_used", "used")).drop("_used"))
    _write(users.unionByName(new_users.select(*users.columns)), out_dir, "users")
    _write(distinct_messages(marked, "id"), out_dir, "email_codes")
    _write(audit, out_dir, "signup_outcomes")
    return {"accepted": new_users.count()}


def quarantine_orphans_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Moves commands naming no device and owners naming no user to quarantine."""
    fleet = Fleet(spark, data_dir)
    orphans = (retention.find_orphans(fleet.rpc_log, fleet.devices, "rpc_log", "device_id")
               .unionByName(retention.find_orphans(fleet.devices, fleet.table("users"), "devices", "user_id")))
    orphans = orphans.checkpoint(eager=True)
    for name, table in (("rpc_log", fleet.rpc_log), ("devices", fleet.devices)):
        moved = orphans.filter(F.col("child_table") == name).select(F.col("child_id").alias("id"))
        _write(table.join(moved, "id", "left_anti"), out_dir, name)
    _write(orphans, out_dir, "quarantine")
    return {"orphans": orphans.count()}


def quarantine_broken_rows_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Moves the rows that break their table's rules to ``<table>_quarantine``, with the rules' names."""
    fleet = Fleet(spark, data_dir)
    moved = {}
    for name in quality.STORED_TABLES:
        rows = quality.with_broken_rules(fleet.table(name), name).checkpoint(eager=True)
        _write(rows.filter(F.size("broken") == 0).drop("broken"), out_dir, name)
        _write(rows.filter(F.size("broken") > 0), out_dir, f"{name}_quarantine")
        moved[name] = rows.filter(F.size("broken") > 0).count()
    return moved


def write_history_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Writes the merged energy history partitioned by ``ts_month``."""
    hist = Fleet(spark, data_dir).history.select("device_id", "ts", "ts_month", *[
        c for c in ("charge_wh_total", "discharge_wh_total", "pv_wh_total", "grid_wh_total", "load_wh_total")])
    _write(hist, out_dir, "history_energy", "ts_month")
    return {"months": hist.select("ts_month").distinct().count()}
