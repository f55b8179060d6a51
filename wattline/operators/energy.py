"""Energy rollups over the merged history (one row per device and time).

Rollups filter the period on ``ts_month`` as well as ``ts`` so a store
partitioned by month is pruned to the months in range, aggregate partially
before the shuffle, and attach serials only after aggregation, so the join sees
one row per device and bucket instead of one per reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import period_bounds, ts_lit
from wattline.operators.ingest import ENERGY_MEASURES
from wattline.operators.paging import number_rows
from wattline.operators.state import serial_for

def filter_period(history: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= ts < end``; the month bound prunes month partitions."""
    first_month = dt.date(start.year, start.month, 1)
    last = end - dt.timedelta(microseconds=1)
    last_month = dt.date(last.year, last.month, 1)
    return history.filter((F.col("ts_month") >= F.lit(first_month))
                          & (F.col("ts_month") <= F.lit(last_month))
                          & (F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end)))


def bucket_columns(grain: str) -> dict[str, F.Column]:
    """The three bucket columns; only the one for ``grain`` is set."""
    hour = F.date_trunc("hour", "ts")
    day = F.to_date("ts")
    month = F.trunc(F.to_date("ts"), "month")
    return {
        "hour": hour if grain == "hour" else F.lit(None).cast("timestamp"),
        "day": day if grain == "day" else F.lit(None).cast("date"),
        "month": month if grain == "month" else F.lit(None).cast("date"),
    }


def sum_measures() -> list[F.Column]:
    return [F.sum(m).alias(m) for m in ENERGY_MEASURES]


def energy_rollup(history: DataFrame, devices: DataFrame, period: str = "today",
                  as_of: str | dt.datetime | None = None, date: str | dt.date | None = None,
                  numbered: bool = True) -> DataFrame:
    """Sums of the five counters per device and bucket for a calendar period.

    ``history`` is the merged energy table and ``devices`` the registry. A
    device with energy rows but no registry row was registered by its first
    valid history message under a generated serial, so its serial is generated
    here rather than found by parsing realtime traffic. One row per
    (device_id, bucket) with rows; ``position`` numbers rows by bucket
    descending, then device_id ascending.
    """
    start, end, grain = period_bounds(period, as_of, date)
    buckets = bucket_columns(grain)
    sums = (filter_period(history, start, end)
            .groupBy("device_id", buckets[grain].alias(grain))
            .agg(*sum_measures()))
    serials = devices.select(F.col("id").alias("device_id"), "device_sn")
    out = sums.join(serials, "device_id", "left")
    out = out.select("device_id", F.coalesce("device_sn", serial_for(F.col("device_id"))).alias("device_sn"),
                     *[(F.col(g) if g == grain else buckets[g]).alias(g) for g in ("hour", "day", "month")],
                     *ENERGY_MEASURES)
    if not numbered:
        return out
    return number_rows(out, [F.col(grain).desc(), F.col("device_id").asc()])


def energy_bucket_count(history: DataFrame, period: str = "today",
                        as_of: str | dt.datetime | None = None,
                        date: str | dt.date | None = None) -> DataFrame:
    """Distinct (device, bucket) pairs in a period: the total behind a paged rollup."""
    start, end, grain = period_bounds(period, as_of, date)
    bucket = bucket_columns(grain)[grain]
    pairs = filter_period(history, start, end).select("device_id", bucket.alias("bucket")).distinct()
    return pairs.agg(F.count(F.lit(1)).alias("bucket_count"))


def owner_energy_rollup(history: DataFrame, devices: DataFrame, period: str = "month", as_of: str | dt.datetime | None = None,
                        date: str | dt.date | None = None) -> DataFrame:
    """Per-device rollup rows for each owner's current devices, numbered per owner.

    Still one row per device and bucket; nothing is summed across an owner's
    devices. Ownership comes from ``devices`` now.
    """
    start, end, grain = period_bounds(period, as_of, date)
    rollup = energy_rollup(history, devices, period, as_of, date, numbered=False)
    owned = devices.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("id").alias("device_id"))
    rows = rollup.join(owned, "device_id").select("user_id", "device_id", "device_sn", grain,
                                                  *ENERGY_MEASURES)
    return number_rows(rows, [F.col(grain).desc(), F.col("device_id").asc()],
                       partition_by=["user_id"])


def fleet_daily_energy(history: DataFrame) -> DataFrame:
    """Fleet energy balance per UTC day: devices, (device, ts) keys and counter sums."""
    return (history.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count_distinct("device_id").alias("devices"),
                 F.count(F.lit(1)).alias("rows"), *sum_measures()))


def energy_by_model_month(history: DataFrame, devices: DataFrame) -> DataFrame:
    """Counter sums per device model and month; devices without a model group as null
    (devices registered by traffic have no model).

    Sums are taken per device and month first, so the join to the registry
    sees one row per device and month.
    """
    per_device = (history.groupBy("device_id", "ts_month").agg(*sum_measures()))
    models = devices.select(F.col("id").alias("device_id"), "model")
    return (per_device.join(models, "device_id", "left")
            .groupBy("model", F.col("ts_month").alias("month"))
            .agg(F.count_distinct("device_id").alias("devices"), *sum_measures()))


def energy_corrections_report(history_rows: DataFrame) -> DataFrame:
    """Per device and month: messages, distinct keys, corrected keys and late rows.

    ``history_rows`` are normalized, de-duplicated history messages. A key is
    corrected when two or more messages carry it; a row is late when it
    arrived more than 24 hours after its ``ts``.
    """
    late = (F.col("received_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS"))
    per_key = (history_rows.groupBy("device_id", "ts")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late")))
    return (per_key.groupBy("device_id", F.trunc(F.to_date("ts"), "month").alias("month"))
            .agg(F.sum("n").cast("bigint").alias("messages"),
                 F.count(F.lit(1)).alias("keys"),
                 F.count_if(F.col("n") >= 2).alias("corrected_keys"),
                 F.sum("late").cast("bigint").alias("late_rows")))

