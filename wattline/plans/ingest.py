"""Ingest jobs over a folder of landed tables: raw messages to validated tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import ingest
from wattline.operators.ingest import ENERGY_MEASURES, REALTIME_MEASURES, ord_col
from wattline.plans.base import Fleet


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages, one row per seq: kind, device key, arrival and payload."""
    routed = Fleet(spark, data_dir).routed.drop("body")
    return ingest.distinct_messages(routed)


def normalize_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid realtime readings, one row per message."""
    return ingest.distinct_messages(Fleet(spark, data_dir).realtime)


def normalize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid energy rows with their event time, one row per message."""
    return ingest.distinct_messages(Fleet(spark, data_dir).history_rows)


def normalize_alarm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid alarm raise and clear events, one row per message."""
    return ingest.distinct_messages(Fleet(spark, data_dir).alarm_events)


def normalize_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter documents with their update time, one row per message."""
    return ingest.distinct_messages(Fleet(spark, data_dir).param_docs)


def normalize_rpc_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid command replies, one row per message."""
    return ingest.distinct_messages(Fleet(spark, data_dir).acks)


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages with the first reason: topic, body, value or unknown_device."""
    fleet = Fleet(spark, data_dir)
    return ingest.quarantine_with_registry(fleet.messages, fleet.devices)


def register_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with devices first seen in realtime or history traffic appended."""
    return Fleet(spark, data_dir).registered


def ingest_realtime_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid reading per device; the last message replaces the whole row."""
    snap = Fleet(spark, data_dir).snapshot
    return snap.select("device_id", "updated_at", *[n for n, _ in REALTIME_MEASURES])


def ingest_energy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One energy row per (device_id, ts): the last arrival's counters."""
    hist = Fleet(spark, data_dir).history
    return hist.select("device_id", "ts", "ts_month", *ENERGY_MEASURES)


def ingest_device_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest parameter document per known device."""
    return Fleet(spark, data_dir).params.select("device_id", "para", "updated_at")


def settle_rpc_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command log after applying device replies."""
    return Fleet(spark, data_dir).settled


def device_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid realtime arrival per device and how many messages it sent."""
    rt = ingest.distinct_messages(Fleet(spark, data_dir).realtime.select("seq", "device_id", "received_at"))
    return rt.groupBy("device_id").agg(F.max("received_at").alias("last_seen"),
                                       F.count(F.lit(1)).alias("messages"))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and kind: rows, messages, replays, redeliveries and quarantined.

    A redelivery is a message whose topic and payload equal those of an earlier
    message. Contents are compared by a SHA-256 digest, so no payload is shuffled. Each
    digest is reduced to its first arrival by a partial aggregate, and every later
    message of the same content counts.
    """
    fleet = Fleet(spark, data_dir)
    cm = ingest.classify_topics(fleet.messages).select(
        "seq", "received_at",
        F.unhex(F.sha2(F.concat(F.length("topic").cast("string"), F.lit("/"), "topic", "payload"), 256)).alias("content"),
        F.coalesce(F.col("kind"), F.lit("unrouted")).alias("kind"))
    per_seq = (cm.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"),
                                     F.first("content").alias("content"),
                                     F.first("received_at").alias("received_at"),
                                     F.first("kind").alias("kind")))
    firsts = per_seq.groupBy("content").agg(F.min(ord_col()).alias("_first"))
    redelivered = (per_seq.join(firsts, "content")
                   .select("seq", (ord_col() > F.col("_first")).alias("redelivery")))
    quarantined = ingest.quarantine_with_registry(fleet.messages, fleet.devices).select(
        "seq", F.lit(True).alias("q"))
    facts = (per_seq.select("seq", "copies", "received_at", "kind")
             .join(redelivered, "seq")
             .join(quarantined, "seq", "left"))
    return facts.groupBy(F.to_date("received_at").alias("day"), "kind").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("replays"),
        F.count_if("redelivery").alias("redeliveries"),
        F.count_if(F.coalesce(F.col("q"), F.lit(False))).alias("quarantined"))
