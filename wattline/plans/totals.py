"""Totals behind the paged lists, and rule checks over whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import quality
from wattline.operators.energy import energy_rollup
from wattline.operators.fleet import owned
from wattline.plans.base import Fleet


def result_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each paged list has: one total per fleet list, and one per user for personal lists.

    Totals count the filtered rows themselves; nothing is sorted or numbered for them.
    """
    fleet = Fleet(spark, data_dir)
    devices = fleet.devices
    serials = devices.select(F.col("id").alias("device_id"), "device_sn")
    audit_type = F.get_json_object("details", "$.device_type")
    shared = {
        "fleet_alarm_search": fleet.open_alarms.filter("level = 'critical'").join(serials, "device_id", "left"),
        "rpc_log_search": fleet.settled.filter("status = 'failed'").join(serials, "device_id"),
        "list_firmware": fleet.table("firmware_files").filter("is_active"),
        "search_firmware_audit": fleet.table("firmware_audit").filter(audit_type == "HX-5K"),
    }
    owners = owned(devices).select("user_id", "device_id")
    month = energy_rollup(fleet.history, devices, "month", as_of="2026-03-15T12:00:00Z", numbered=False)
    personal = {
        "owner_devices": owners,
        "owner_realtime": fleet.snapshot.join(owners, "device_id"),
        "owner_open_alarms": fleet.open_alarms.join(owners, "device_id"),
        "owner_alarm_history": fleet.archive.join(owners, "device_id"),
        "owner_energy_rollup": month.join(owners, "device_id"),
    }
    totals = [rows.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(name).alias("list"), F.lit(None).cast("bigint").alias("user_id"), "total") for name, rows in shared.items()]
    counted = reduce(DataFrame.unionByName, [
        rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("total")).withColumn("list", F.lit(name))
        for name, rows in personal.items()])
    users = (fleet.table("users").select(F.col("id").alias("user_id")).union(owners.select("user_id"))
             .filter("user_id is not null").distinct()
             .withColumn("list", F.explode(F.array(*[F.lit(name) for name in personal]))))
    per_user = users.join(counted, ["list", "user_id"], "left").select(
        "list", "user_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
    return reduce(DataFrame.unionByName, [*totals, per_user])


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and rule, the rows checked and the rows that break the rule."""
    fleet = Fleet(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        quality.rule_report(fleet.table(name), name) for name in quality.STORED_TABLES])
