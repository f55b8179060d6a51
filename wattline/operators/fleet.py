"""Fleet views: freshness, online status, owner scoping and per-device overviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import ts_lit, utc
from wattline.operators.paging import number_rows


def online_flag(updated_at: Column, as_of: str | dt.datetime, fresh_secs: int = 60) -> Column:
    """Online when ``as_of - updated_at <= fresh_secs`` (inclusive; future times count).

    A device without a reading is offline.
    """
    if fresh_secs < 0:
        raise ValueError("fresh_secs must not be negative")
    threshold = utc(as_of) - dt.timedelta(seconds=fresh_secs)
    return F.coalesce(updated_at >= ts_lit(threshold), F.lit(False))


def last_seen(readings: DataFrame) -> DataFrame:
    """Newest arrival per device and how many readings it sent (``readings`` distinct by seq)."""
    return readings.groupBy("device_id").agg(F.max("received_at").alias("last_seen"),
                                             F.count(F.lit(1)).alias("messages"))


def device_online_status(registered: DataFrame, snapshot: DataFrame, as_of, fresh_secs: int = 60) -> DataFrame:
    """Every registered device with its last update and online flag."""
    rows = registered.select(F.col("id").alias("device_id"), "device_sn").join(
        snapshot.select("device_id", "updated_at"), "device_id", "left")
    return rows.withColumn("online", online_flag(F.col("updated_at"), as_of, fresh_secs))


def online_summary(registered: DataFrame, snapshot: DataFrame, as_of, fresh_secs: int = 60) -> DataFrame:
    """Total, online and offline device counts in one pass."""
    status = device_online_status(registered, snapshot, as_of, fresh_secs)
    return status.agg(F.count(F.lit(1)).alias("total_devices"),
                      F.count_if("online").alias("online_devices")).select(
        "total_devices", "online_devices",
        (F.col("total_devices") - F.col("online_devices")).alias("offline_devices"),
        F.lit(fresh_secs).cast("bigint").alias("fresh_secs"))


def devices_by_serial(devices: DataFrame, serials: DataFrame) -> DataFrame:
    """Devices whose serial is in ``serials`` (column ``device_sn``), matched exactly."""
    return devices.join(serials.select("device_sn").distinct(), "device_sn", "left_semi")


def realtime_by_serial(snapshot: DataFrame, devices: DataFrame, serials: DataFrame, as_of,
                       fresh_secs: int = 60) -> DataFrame:
    """Latest readings of the listed devices with the online flag; silent devices are absent."""
    listed = devices_by_serial(devices, serials).select("device_sn", F.col("id").alias("device_id"))
    rows = listed.join(snapshot, "device_id")
    return rows.select("device_sn", "device_id", "updated_at", "soc", "soh", "pv", "load", "grid", "batt",
                       online_flag(F.col("updated_at"), as_of, fresh_secs).alias("online"))


def owned(devices: DataFrame) -> DataFrame:
    """``user_id, device_id, device_sn`` of every device someone owns now."""
    return devices.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("id").alias("device_id"), "device_sn")


def owner_realtime(snapshot: DataFrame, devices: DataFrame, as_of, fresh_secs: int = 60) -> DataFrame:
    """Each owner's device readings, newest first, numbered per owner."""
    rows = owned(devices).join(snapshot, "device_id").select(
        "user_id", "device_id", "device_sn", "updated_at", "soc", "pv", "load", "grid",
        online_flag(F.col("updated_at"), as_of, fresh_secs).alias("online"))
    return number_rows(rows, [F.col("updated_at").desc(), F.col("device_id").asc()], partition_by=["user_id"])


def newest_reading_by_owner(snapshot: DataFrame, devices: DataFrame, as_of, fresh_secs: int = 60) -> DataFrame:
    """Per owner, the reading with the greatest ``updated_at`` (ties: smaller device_id).

    A partial ``max`` over a struct, so an owner of many devices is reduced
    before the shuffle.
    """
    rows = owned(devices).join(snapshot, "device_id")
    best = rows.groupBy("user_id").agg(F.max(F.struct(
        "updated_at", (-F.col("device_id")).alias("neg_id"), "device_id", "device_sn", "soc")).alias("_b"))
    return best.select("user_id", "_b.device_id", "_b.device_sn", "_b.updated_at", "_b.soc",
                       online_flag(F.col("_b.updated_at"), as_of, fresh_secs).alias("online"))


def owner_devices(devices: DataFrame) -> DataFrame:
    """Each owner's devices, newest id first, numbered per owner for paging."""
    rows = devices.filter(F.col("user_id").isNotNull()).select("user_id", "id", "device_sn")
    return number_rows(rows, [F.col("id").desc()], partition_by=["user_id"])


def params_by_serial(params: DataFrame, devices: DataFrame, serials: DataFrame) -> DataFrame:
    listed = devices_by_serial(devices, serials).select(F.col("id").alias("device_id"))
    return params.join(listed, "device_id", "left_semi").select("device_id", "para", "updated_at")


def device_health_overview(registered: DataFrame, snapshot: DataFrame, open_alarms: DataFrame,
                           settled: DataFrame, as_of, fresh_secs: int = 60) -> DataFrame:
    """One row per registered device: owner, freshness, charge, open alarms, pending commands.

    Alarm and command counts are aggregated per device before they are joined,
    so each join sees at most one row per device.
    """
    alarms = open_alarms.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("open_alarms"),
        F.count_if(F.col("level") == "critical").alias("critical_alarms"))
    pending = settled.filter(F.col("status") == "pending").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pending_commands"))
    rows = (registered.select(F.col("id").alias("device_id"), "device_sn", "user_id")
            .join(snapshot.select("device_id", "updated_at", "soc"), "device_id", "left")
            .join(alarms, "device_id", "left")
            .join(pending, "device_id", "left"))
    return rows.select(
        "device_id", "device_sn", "user_id", "updated_at", "soc",
        online_flag(F.col("updated_at"), as_of, fresh_secs).alias("online"),
        F.coalesce("open_alarms", F.lit(0)).cast("bigint").alias("open_alarms"),
        F.coalesce("critical_alarms", F.lit(0)).cast("bigint").alias("critical_alarms"),
        F.coalesce("pending_commands", F.lit(0)).cast("bigint").alias("pending_commands"))
