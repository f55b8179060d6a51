"""Command jobs: admission, outbound messages, settlement reports and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import commands
from wattline.operators.ingest import distinct_messages
from wattline.operators.parameters import setting_drift
from wattline.operators.retention import expire_rpc_log as expire_log
from wattline.operators.retention import purge_all_counts as count_and_empty
from wattline.operators.retention import purge_by_serial
from wattline.plans.alarms import retired_serials
from wattline.plans.base import Fleet


def admit_user_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every parameter change request under the owner rules."""
    fleet = Fleet(spark, data_dir)
    return commands.admit_user_commands(fleet.table("command_requests"), fleet.table("users"), fleet.devices)


def admit_staff_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every parameter change request under the staff rules."""
    fleet = Fleet(spark, data_dir)
    return commands.admit_staff_commands(fleet.table("command_requests"), fleet.table("users"), fleet.devices)


def rpc_outbox_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outbound command message per admitted staff command, addressed by serial."""
    fleet = Fleet(spark, data_dir)
    admitted = commands.admit_staff_commands(fleet.table("command_requests"), fleet.table("users"),
                                             fleet.devices, keep_serial=True)
    return commands.rpc_outbox(admitted)


def rpc_log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed commands with serials, newest first."""
    fleet = Fleet(spark, data_dir)
    return commands.search_rpc_log(fleet.settled, fleet.devices, status="failed")


def unmatched_rpc_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device replies that settled no command, with the reason."""
    fleet = Fleet(spark, data_dir)
    return commands.unmatched_rpc_acks(fleet.rpc_log, distinct_messages(fleet.acks), fleet.devices)


def command_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parameter name: how commands ended and how fast devices replied."""
    return commands.command_ack_latency(Fleet(spark, data_dir).settled)


def expire_rpc_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands surviving 30-day retention at 2026-06-30 23:59:59, pending included."""
    kept = expire_log(Fleet(spark, data_dir).rpc_log, "2026-06-30T23:59:59Z", 30)
    return kept.select("id", "created_at")


def purge_rpc_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands left after purging the retired devices."""
    fleet = Fleet(spark, data_dir)
    return purge_by_serial(fleet.rpc_log, fleet.devices, retired_serials(fleet.devices)).select("id", "device_id")


def purge_all_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by the alarm archive and the command log before both are emptied."""
    fleet = Fleet(spark, data_dir)
    return count_and_empty({"alarm_history": fleet.archive, "rpc_log": fleet.rpc_log})


def confirmed_setting_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings that devices confirmed, against the parameters they report."""
    fleet = Fleet(spark, data_dir)
    return setting_drift(fleet.settled, fleet.params)
