"""Alarm jobs: lifecycle, archive, searches, acknowledgements and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.time import ts_lit
from wattline.operators import alarms
from wattline.operators.ingest import distinct_messages, topics_of
from wattline.operators.retention import expire_alarm_history as expire_archive
from wattline.operators.retention import purge_by_serial
from wattline.operators.timeline import readings_before
from wattline.plans.base import Fleet
from wattline.session import saved

# Operator and time used by the acknowledgement jobs.
ACK_BY = "ops"
ACK_AT = "2026-07-01T00:00:00Z"


def ingest_alarm_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open alarms after all alarm messages: repeats counted, clears applied."""
    return Fleet(spark, data_dir).open_alarms


def archive_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed episodes as archive rows with clear time and duration."""
    return Fleet(spark, data_dir).archive


def unhandled_alarm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open alarms still needing handling: a total row and one row per level."""
    return alarms.unhandled_alarm_counts(Fleet(spark, data_dir).open_alarms)


def fleet_alarm_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open critical alarms fleet-wide, newest first, with serials."""
    fleet = Fleet(spark, data_dir)
    return alarms.search_alarms(fleet.open_alarms, fleet.devices, level="critical")


def owner_open_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's open alarms on the devices they own now, numbered newest first."""
    fleet = Fleet(spark, data_dir)
    return alarms.owner_open_alarms(fleet.open_alarms, fleet.devices)


def owner_alarm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's archived alarm episodes on the devices they own now, numbered newest first."""
    fleet = Fleet(spark, data_dir)
    return alarms.owner_alarm_history(fleet.archive, fleet.devices)


def ack_alarms_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledges open alarms with code 0; ``changed`` marks the ones acknowledged now."""
    acked = alarms.ack_alarms_by_code(Fleet(spark, data_dir).open_alarms, 0, ACK_BY, ACK_AT)
    return acked.select("alarm_id", "code", "ack", "ack_by", "ack_time", "changed")


def major_alarm_requests(open_alarms: DataFrame, devices: DataFrame) -> DataFrame:
    """One acknowledgement request per open 'major' alarm: its device serial and code."""
    return (open_alarms.filter(F.col("level") == "major")
            .join(devices.select(F.col("id").alias("device_id"), "device_sn"), "device_id")
            .select("device_sn", "code", F.lit(ACK_BY).alias("by"), ts_lit(ACK_AT).alias("at")))


def ack_alarms_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open alarms after acknowledging, per device serial and code, every device with an open major alarm."""
    fleet = Fleet(spark, data_dir)
    requests = major_alarm_requests(fleet.open_alarms, fleet.devices)
    acked = alarms.ack_alarms_by_device(fleet.open_alarms, fleet.devices, requests)
    return acked.select("alarm_id", "device_id", "code", "level", "ack", "ack_by", "ack_time", "changed")


def archive_critical_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open alarms that are critical and cleared, moved to the archive (normally none)."""
    fleet = Fleet(spark, data_dir)
    requests = major_alarm_requests(fleet.open_alarms, fleet.devices)
    acked = alarms.ack_alarms_by_device(fleet.open_alarms, fleet.devices, requests)
    return alarms.archive_critical(acked).select("alarm_id", "device_id", "level", "duration_secs")


def alarm_duration_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alarm level: closed episodes, raises, mean and longest duration, negative durations."""
    return alarms.alarm_duration_by_level(Fleet(spark, data_dir).archive)


def expire_alarm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived episodes surviving 90-day retention at 2026-06-30 23:59:59."""
    kept = expire_archive(Fleet(spark, data_dir).archive, "2026-06-30T23:59:59Z", 90)
    return kept.select("alarm_id", "archived_at")


def retired_serials(devices: DataFrame) -> DataFrame:
    """Serials of the devices in status 'retired'."""
    return devices.filter(F.col("status") == "retired").select("device_sn")


def purge_alarm_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived episodes left after purging the retired devices."""
    fleet = Fleet(spark, data_dir)
    kept = purge_by_serial(fleet.archive, fleet.devices, retired_serials(fleet.devices))
    return kept.select("alarm_id", "device_id")


def top_alarm_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty (alarm type, code) pairs raised most often, with the devices raising them."""
    return alarms.top_alarm_codes(distinct_messages(Fleet(spark, data_dir).alarm_events), 20)


def alarm_flapping_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm keys that were raised and cleared more than once on one day."""
    return alarms.flapping_keys(Fleet(spark, data_dir).archive, 1)


def alarm_onset_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alarm episode, open or closed, with the device's last reading before its first raise."""
    fleet = Fleet(spark, data_dir)
    columns = ["alarm_id", "device_id", "alarm_type", "code", "level", "first_triggered_at"]
    # Read twice below, so the alarms are followed once and their episodes written down.
    episodes = saved(fleet.open_alarms.select(*columns).unionByName(fleet.archive.select(*columns)))
    # An alarm's id is the seq of the alarm message that raised it first.
    arrivals = topics_of(fleet.messages, ("alarm",)).select(F.col("seq").alias("alarm_id"), "received_at")
    raised = (episodes.join(arrivals, "alarm_id").groupBy("alarm_id", "device_id")
              .agg(F.min("received_at").alias("received_at"))
              .select(F.col("alarm_id").alias("event_id"), "device_id", "received_at", F.col("alarm_id").alias("seq")))
    measures = ["soc", "pv", "load", "grid", "batt", "ac_v"]
    before = readings_before(raised, fleet.realtime, measures).withColumnRenamed("event_id", "alarm_id")
    return episodes.join(before, "alarm_id", "left").select(
        *columns, *[f"reading.{c}" for c in ["reading_seq", "reading_at", *measures]])
