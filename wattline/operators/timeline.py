"""Questions about neighbouring readings of a device: outages, and the reading before an event.

A device may send a large share of all traffic, so its readings are never put in order in
one task. They are cut into chunks of time, each chunk is reduced on its own, and only one
row per device and chunk is ordered across chunks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import seconds_between, ts_lit
from wattline.session import saved

CHUNK_SECONDS = 3600


def time_chunk(time: str, seconds: int) -> Column:
    """The number of the chunk of ``seconds`` that a time falls into."""
    return F.expr(f"floor(unix_micros({time}) / {seconds * 1_000_000})")


def device_outages(readings: DataFrame, as_of: str | dt.datetime, fresh_secs: int = 60) -> DataFrame:
    """Periods of more than ``fresh_secs`` without a reading, up to ``as_of``.

    Readings further apart than a chunk's length lie in different chunks, so with chunks of
    ``fresh_secs`` every outage runs from the last reading of one chunk to the first of the
    next. ``back_at`` is null for an outage that goes on at ``as_of``.
    """
    if fresh_secs < 1:
        raise ValueError("fresh_secs must be at least 1")
    chunks = (readings.filter(F.col("received_at") <= ts_lit(as_of))
              .groupBy("device_id", time_chunk("received_at", fresh_secs).alias("chunk"))
              .agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_seen_at")))
    following = F.lead("first_at").over(Window.partitionBy("device_id").orderBy("chunk"))
    ends = chunks.withColumn("back_at", following)
    until = F.coalesce("back_at", ts_lit(as_of))
    silent = F.unix_micros(until) - F.unix_micros("last_seen_at") > fresh_secs * 1_000_000
    return ends.filter(silent).select("device_id", "last_seen_at", "back_at",
                                      seconds_between(until, F.col("last_seen_at")).alias("outage_secs"))


def readings_before(events: DataFrame, readings: DataFrame, measures: list[str]) -> DataFrame:
    """For each event, its device's last reading that arrived before it.

    ``events`` holds ``event_id, device_id, received_at, seq``. Returns ``event_id`` and
    ``reading``, a struct of ``reading_seq``, ``reading_at`` and the measures, null when the
    device has no earlier reading.
    """
    reading = F.struct(F.col("seq").alias("reading_seq"), F.col("received_at").alias("reading_at"), *measures)
    both = (readings.select("device_id", "received_at", "seq", reading.alias("reading"))
            .unionByName(events.select("device_id", "received_at", "seq", "event_id"), allowMissingColumns=True)
            .withColumn("chunk", time_chunk("received_at", CHUNK_SECONDS)))
    in_chunk = Window.partitionBy("device_id", "chunk").orderBy("received_at", "seq", "event_id")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = saved(both.withColumns({"seen": F.last("reading", ignorenulls=True).over(so_far),
                                   "chunk_end": F.lead("seq").over(in_chunk).isNull()})
                 .filter(F.col("event_id").isNotNull() | F.col("chunk_end"))
                 .select("device_id", "chunk", "event_id", "seen", "chunk_end"))
    earlier_chunks = Window.partitionBy("device_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = held.filter("chunk_end").select(
        "device_id", "chunk", F.last("seen", ignorenulls=True).over(earlier_chunks).alias("earlier"))
    return (held.filter("event_id is not null").join(earlier, ["device_id", "chunk"])
            .select("event_id", F.coalesce("seen", "earlier").alias("reading")))
