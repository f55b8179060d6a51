"""Fleet view jobs: online status, owner views, serial lookups and overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import fleet as views
from wattline.operators import retention, timeline
from wattline.plans.base import Fleet

# The time and freshness window of the status views.
AS_OF = "2026-06-30T12:00:00Z"
FRESH_SECS = 86400


def device_online_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered device with its last update and online flag at the status time."""
    fleet = Fleet(spark, data_dir)
    return views.device_online_status(fleet.registered, fleet.snapshot, AS_OF, FRESH_SECS)


def online_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, online and offline devices at the status time."""
    fleet = Fleet(spark, data_dir)
    return views.online_summary(fleet.registered, fleet.snapshot, AS_OF, FRESH_SECS)


def realtime_by_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readings of the devices in status 'fault'."""
    fleet = Fleet(spark, data_dir)
    serials = fleet.devices.filter(F.col("status") == "fault").select("device_sn")
    return views.realtime_by_serial(fleet.snapshot, fleet.devices, serials, AS_OF, FRESH_SECS)


def owner_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's latest device readings with the online flag, numbered newest first."""
    fleet = Fleet(spark, data_dir)
    return views.owner_realtime(fleet.snapshot, fleet.devices, AS_OF, FRESH_SECS)


def newest_reading_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's single most recent reading among their devices."""
    fleet = Fleet(spark, data_dir)
    return views.newest_reading_by_owner(fleet.snapshot, fleet.devices, AS_OF, FRESH_SECS)


def owner_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's devices, numbered by id descending for paging."""
    return views.owner_devices(Fleet(spark, data_dir).devices)


def params_by_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter documents of the devices of model 'HX-10K'."""
    fleet = Fleet(spark, data_dir)
    serials = fleet.devices.filter(F.col("model") == "HX-10K").select("device_sn")
    return views.params_by_serial(fleet.params, fleet.devices, serials)


def device_health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered device: owner, freshness, charge, open alarms and pending commands."""
    fleet = Fleet(spark, data_dir)
    return views.device_health_overview(fleet.registered, fleet.snapshot, fleet.open_alarms, fleet.settled,
                                        AS_OF, FRESH_SECS)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands naming no device, and devices naming no user."""
    fleet = Fleet(spark, data_dir)
    return (retention.find_orphans(fleet.rpc_log, fleet.devices, "rpc_log", "device_id")
            .unionByName(retention.find_orphans(fleet.devices, fleet.table("users"), "devices", "user_id")))


def cascade_delete_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, rows deleted or nulled when the retired devices are deleted."""
    fleet = Fleet(spark, data_dir)
    doomed = fleet.devices.filter(F.col("status") == "retired").select("id")
    report, _ = retention.cascade_delete(
        fleet.devices, doomed,
        cascade={"realtime": fleet.snapshot, "history_energy": fleet.history,
                 "device_para": fleet.params, "rpc_log": fleet.settled},
        set_null={"alarms": fleet.open_alarms},
        untouched={"alarm_history": fleet.archive})
    return report


def approx_daily_reporting_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices with valid readings per UTC day, and exact reading counts.

    HyperLogLog++ sketches merge across partitions, so a day's estimate never
    needs its device ids in one place.
    """
    from wattline.operators.ingest import distinct_messages
    readings = distinct_messages(Fleet(spark, data_dir).realtime.select("seq", "device_id", "received_at"))
    return readings.groupBy(F.to_date("received_at").alias("day")).agg(
        F.approx_count_distinct("device_id", rsd=0.01).alias("devices"),
        F.count(F.lit(1)).alias("readings"))


def soc_percentiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily 10th, 50th and 90th percentiles of state of charge.

    ``percentile_approx`` keeps a mergeable quantile sketch per day; with an
    accuracy of 1000 the rank error stays within 0.1% of the day's readings.
    """
    from wattline.operators.ingest import distinct_messages
    readings = distinct_messages(Fleet(spark, data_dir).realtime.select("seq", "received_at", "soc"))
    q = F.percentile_approx(F.col("soc").cast("int"), [0.1, 0.5, 0.9], 1000)
    return (readings.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("day", "readings", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def device_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period of more than a day in which a device sent no reading, up to the status time."""
    return timeline.device_outages(Fleet(spark, data_dir).realtime, AS_OF, FRESH_SECS)
