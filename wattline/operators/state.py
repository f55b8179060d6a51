"""Keyed merges: the next table from the current one and a batch of changes.

Each merge is a pure function, so a batch job is a merge into an empty state
and a streaming job applies the same merge once per micro-batch. State rows
keep the arrival order ``(received_at, seq)`` of the message that wrote them,
which makes merges order-free: replaying a batch, or applying batches out of
order, gives the same table.

"Last arrival wins" is a ``max`` over a struct that leads with the arrival
order. It aggregates partially before the shuffle, so a device sending a large
share of the traffic still contributes one row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.ingest import ENERGY_MEASURES, REALTIME_MEASURES

REALTIME_STATE = ("device_id", "updated_at", "seq",
                  *[n for n, _ in REALTIME_MEASURES])
HISTORY_STATE = ("device_id", "ts", "ts_month", *ENERGY_MEASURES, "received_at", "seq")
PARAMS_STATE = ("device_id", "para", "updated_at", "received_at", "seq")


def last_by_arrival(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``(received_at, seq)``."""
    latest = F.max(F.struct("received_at", "seq", *values)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.received_at", "_last.seq",
                                                *[f"_last.{v}" for v in values])


def summarize_realtime(readings: DataFrame) -> DataFrame:
    """Per device, its latest reading (``_last``)."""
    measures = [n for n, _ in REALTIME_MEASURES]
    return readings.groupBy("device_id").agg(
        F.max(F.struct("received_at", "seq", *measures)).alias("_last"))


def snapshot_from_summary(summary: DataFrame) -> DataFrame:
    measures = [n for n, _ in REALTIME_MEASURES]
    return summary.select("device_id", F.col("_last.received_at").alias("updated_at"),
                          F.col("_last.seq").alias("seq"), *[F.col(f"_last.{m}").alias(m) for m in measures])


def summarize_history(rows: DataFrame) -> DataFrame:
    """Per (device_id, ts), the last arrival's counters."""
    return rows.groupBy("device_id", "ts").agg(
        F.max(F.struct("received_at", "seq", *ENERGY_MEASURES)).alias("_last"))


def history_from_summary(summary: DataFrame) -> DataFrame:
    return summary.select("device_id", "ts", F.trunc(F.to_date("ts"), "month").alias("ts_month"),
                          *[F.col(f"_last.{m}").alias(m) for m in ENERGY_MEASURES],
                          F.col("_last.received_at").alias("received_at"), F.col("_last.seq").alias("seq"))


def merge_realtime(state: DataFrame | None, readings: DataFrame) -> DataFrame:
    """Latest reading per device: the last arrival replaces the whole row.

    ``readings`` are normalized realtime rows; ``updated_at`` is the arrival
    time of the winning message. State columns: device_id, updated_at, seq and
    the 25 measures.
    """
    measures = [n for n, _ in REALTIME_MEASURES]
    changes = readings.select("device_id", "received_at", "seq", *measures)
    if state is not None:
        changes = state.select("device_id", F.col("updated_at").alias("received_at"), "seq",
                               *measures).unionByName(changes)
    merged = last_by_arrival(changes, ["device_id"], measures)
    return merged.select("device_id", F.col("received_at").alias("updated_at"), "seq", *measures)


def merge_history(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """One energy row per (device_id, ts): a later message replaces the counters.

    A late row with an old ``ts`` overwrites its key in whatever month it
    falls. State columns: device_id, ts, ts_month, the counters, received_at, seq.
    """
    changes = rows.select("device_id", "ts", *ENERGY_MEASURES, "received_at", "seq")
    if state is not None:
        changes = state.select("device_id", "ts", *ENERGY_MEASURES, "received_at", "seq") \
            .unionByName(changes)
    merged = last_by_arrival(changes, ["device_id", "ts"], list(ENERGY_MEASURES))
    return merged.select("device_id", "ts", F.trunc(F.to_date("ts"), "month").alias("ts_month"),
                         *ENERGY_MEASURES, "received_at", "seq")


def merge_params(state: DataFrame | None, docs: DataFrame) -> DataFrame:
    """Latest parameter document per device, replaced whole, never merged.

    The last arrival wins even when its ``updated_at`` is older.
    """
    changes = docs.select("device_id", "para", "updated_at", "received_at", "seq")
    if state is not None:
        changes = state.select(*PARAMS_STATE).unionByName(changes)
    merged = last_by_arrival(changes, ["device_id"], ["para", "updated_at"])
    return merged.select(*PARAMS_STATE)


def serial_for(device_id) -> F.Column:
    """Generated serial: 'SN' and the id zero-padded to at least four digits."""
    return F.format_string("SN%04d", device_id)


def new_devices(devices: DataFrame, first_reports: DataFrame) -> DataFrame:
    """Registry rows for the devices of ``first_reports`` that ``devices`` lacks."""
    new = (first_reports.join(devices.select(F.col("id").alias("device_id")), "device_id", "left_anti")
           .select(F.col("device_id").alias("id"), serial_for(F.col("device_id")).alias("device_sn"),
                   F.col("first_ord.received_at").alias("created_at")))
    return devices.limit(0).unionByName(new, allowMissingColumns=True).select(devices.columns)


def register_devices(devices: DataFrame, first_reports: DataFrame) -> DataFrame:
    """The registry plus every device first seen in valid realtime or history traffic.

    ``first_reports`` holds ``device_id, first_ord`` per reporting device. A new
    device gets a generated serial and is created at its first valid arrival;
    its other columns are null. Existing rows are unchanged.
    """
    return devices.unionByName(new_devices(devices, first_reports))
