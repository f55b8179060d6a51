"""Alarm lifecycles: raise, repeat, acknowledge, clear and archive.

Events are grouped by key ``(device_id, alarm_type, code)`` in arrival order.
An episode is a key's run of events after the previous clear, up to and
including the next clear, so an event's episode number is the count of clears
before it. Episodes that end in a clear go to the archive; a key's last
episode, if it has a raise and no clear, is its open alarm.

The running count is computed in two levels so no key has to fit in one task:
events are cut into hourly chunks per key, each chunk's clears are counted
(a partial aggregate), a window over that small table gives each chunk the
clears of earlier chunks, and a window inside each chunk adds the rest. The
per-episode aggregate is partial as well.

The same function advances stored open alarms by a batch of events: each open
row enters as the earliest raise of its key, carrying its id, first trigger
time and count, so a batch job is simply the advance of an empty state.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import seconds_between, ts_lit
from wattline.operators.paging import number_rows
from wattline.session import saved

KEY = ["device_id", "alarm_type", "code"]
ATTRS = ["level", "extra", "remark", "cleared_at", "cleared_by", "ack", "ack_by", "ack_time"]
OPEN_COLUMNS = ["alarm_id", "device_id", "alarm_type", "code", "level", "extra", "status",
                "first_triggered_at", "last_triggered_at", "repeat_count", "remark",
                "cleared_at", "cleared_by", "ack", "ack_by", "ack_time"]
# Stored open alarms also keep the arrival order of their first and last raise.
STATE_COLUMNS = OPEN_COLUMNS + ["first_received_at", "last_received_at", "last_seq"]
ARCHIVE_COLUMNS = OPEN_COLUMNS + ["archived_at", "duration_secs"]
# Stored episodes also keep the place of their clear in arrival order.
ARCHIVE_STATE_COLUMNS = ARCHIVE_COLUMNS + ["cleared_seq"]
CHUNK_SECONDS = 3600


class AlarmState(NamedTuple):
    open: DataFrame       # STATE_COLUMNS
    archived: DataFrame   # ARCHIVE_STATE_COLUMNS, the episodes closed by this batch


def _as_steps(state: DataFrame | None, events: DataFrame) -> DataFrame:
    """Events and stored open alarms in one shape, ready for the episode scan."""
    ev = events.select(
        *KEY, "seq", "received_at", "trigger_at", "is_clear", *ATTRS,
        F.lit(1).alias("weight"),
        F.struct(F.col("received_at").alias("t"), F.col("seq").alias("s")).alias("first_ord"),
        F.col("trigger_at").alias("first_trigger"),
        F.floor(F.unix_seconds("received_at") / CHUNK_SECONDS).alias("chunk"),
    )
    if state is None:
        return ev
    st = state.select(
        *KEY, F.col("last_seq").alias("seq"), F.col("last_received_at").alias("received_at"),
        F.col("last_triggered_at").alias("trigger_at"), F.lit(False).alias("is_clear"), *ATTRS,
        F.col("repeat_count").alias("weight"),
        F.struct(F.col("first_received_at").alias("t"), F.col("alarm_id").alias("s")).alias("first_ord"),
        F.col("first_triggered_at").alias("first_trigger"),
        # Stored alarms precede every new event of their key.
        F.lit(-(1 << 62)).cast("bigint").alias("chunk"),
    )
    return st.unionByName(ev)


def _episodes(steps: DataFrame) -> DataFrame:
    """Adds ``episode``: the number of clears of the same key before each step."""
    by_arrival = [F.col("received_at"), F.col("seq")]
    chunk_key = KEY + ["chunk"]
    # The chunk totals and the row window both read the steps. Writing them down
    # once costs one write of the alarm events, against parsing their raw messages
    # a second time, and each reader takes only the columns that its job needs.
    steps = saved(steps)
    # Replays of a message share key, chunk and arrival, so they sit side by side.
    in_chunk = Window.partitionBy(*chunk_key).orderBy(*by_arrival)
    steps = (steps.withColumn("_prev_seq", F.lag("seq").over(in_chunk))
             .filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
             .drop("_prev_seq"))
    clears = F.col("is_clear").cast("int")
    per_chunk = steps.groupBy(*chunk_key).agg(F.sum(clears).alias("_chunk_clears"))
    earlier_chunks = Window.partitionBy(*KEY).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*chunk_key, F.coalesce(F.sum("_chunk_clears").over(earlier_chunks),
                                                      F.lit(0)).alias("_offset"))
    earlier_rows = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.join(offsets, chunk_key)
    return steps.withColumn("episode", F.col("_offset") + F.coalesce(
        F.sum(clears).over(earlier_rows), F.lit(0))).drop("_offset")


def advance_alarms(state: DataFrame | None, events: DataFrame, both_read: bool = False) -> AlarmState:
    """Open alarms after ``events``, and the episodes those events closed.

    ``events`` are normalized alarm events of known devices; ``state`` holds
    stored open alarms (STATE_COLUMNS) or is ``None``. A repeat keeps the id,
    first trigger time and count, and overwrites every other field from the
    last raise, including the acknowledgement. A clear with nothing open does
    nothing. With ``both_read`` the episodes are written down, for callers that
    read all of both results.
    """
    steps = _episodes(_as_steps(state, events))
    raise_ = ~F.col("is_clear")
    last_raise = F.struct(F.col("received_at"), F.col("seq"), F.col("trigger_at"),
                          *[F.col(a) for a in ATTRS])
    clear = F.struct(F.col("received_at"), F.col("seq"), F.col("cleared_at"), F.col("cleared_by"))
    grouped = steps.groupBy(*KEY, "episode").agg(
        F.min(F.when(raise_, F.struct("first_ord", "first_trigger"))).alias("_first"),
        F.max(F.when(raise_, last_raise)).alias("_last"),
        F.sum(F.when(raise_, F.col("weight"))).alias("_raises"),
        F.max(F.when(F.col("is_clear"), clear)).alias("_clear"),
    ).filter(F.col("_first").isNotNull())
    if both_read:
        grouped = saved(grouped)
    common = [
        F.col("_first.first_ord.s").alias("alarm_id"), *[F.col(k) for k in KEY],
        F.col("_last.level").alias("level"), F.col("_last.extra").alias("extra"),
        F.col("_first.first_trigger").alias("first_triggered_at"),
        F.col("_last.trigger_at").alias("last_triggered_at"),
        F.col("_raises").cast("int").alias("repeat_count"),
        F.col("_last.remark").alias("remark"),
    ]
    open_rows = grouped.filter(F.col("_clear").isNull()).select(
        *common, F.lit("active").alias("status"),
        F.col("_last.cleared_at").alias("cleared_at"), F.col("_last.cleared_by").alias("cleared_by"),
        F.col("_last.ack").alias("ack"), F.col("_last.ack_by").alias("ack_by"),
        F.col("_last.ack_time").alias("ack_time"),
        F.col("_first.first_ord.t").alias("first_received_at"),
        F.col("_last.received_at").alias("last_received_at"),
        F.col("_last.seq").alias("last_seq"),
    ).select(*STATE_COLUMNS)
    archived = grouped.filter(F.col("_clear").isNotNull()).select(
        *common, F.lit("cleared").alias("status"),
        F.col("_clear.cleared_at").alias("cleared_at"), F.col("_clear.cleared_by").alias("cleared_by"),
        F.col("_last.ack").alias("ack"), F.col("_last.ack_by").alias("ack_by"),
        F.col("_last.ack_time").alias("ack_time"),
        F.col("_clear.received_at").alias("archived_at"), F.col("_clear.seq").alias("cleared_seq"),
    ).withColumn("duration_secs", seconds_between(F.col("cleared_at"), F.col("first_triggered_at"))) \
        .select(*ARCHIVE_STATE_COLUMNS)
    return AlarmState(open_rows, archived)


def public_open(state: DataFrame) -> DataFrame:
    return state.select(*OPEN_COLUMNS)


def public_archive(state: DataFrame) -> DataFrame:
    return state.select(*ARCHIVE_COLUMNS)


def late_keys(earlier: DataFrame, events: DataFrame) -> DataFrame:
    """Keys with events that arrived before one of ``earlier``, and their first such event, ``since``."""
    order = F.struct("received_at", "seq")
    since = events.groupBy(*KEY).agg(F.min(order).alias("since"))
    return earlier.join(since, KEY).filter(order > F.col("since")).select(*KEY, "since").distinct()


class Reopened(NamedTuple):
    """What events that land late change about alarm keys (see ``reopen_late``)."""
    keys: DataFrame       # the keys concerned
    events: DataFrame     # their stored events since the last clear that stays
    retracted: DataFrame  # alarm_id and archived_at of archived episodes that no longer hold


def reopen_late(archive: DataFrame, earlier: DataFrame, events: DataFrame) -> Reopened:
    """The alarm keys whose ``events`` arrived before others that were applied already.

    ``earlier`` holds all events applied so far and ``archive`` the closed episodes. A key's episodes
    that were cleared after its first late event are retracted; applying its returned events and the
    late ones together gives the episodes that arrival order gives.
    """
    order = F.struct("received_at", "seq")
    keys = saved(late_keys(earlier, events))
    closed = archive.join(keys, KEY).withColumn("closed", F.struct(F.col("archived_at").alias("received_at"), F.col("cleared_seq").alias("seq")))
    last = closed.filter("closed < since").groupBy(*KEY).agg(F.max("closed").alias("last"))
    again = earlier.join(keys.join(last, KEY, "left"), KEY).filter(F.col("last").isNull() | (order > F.col("last")))
    return Reopened(keys.select(*KEY), again.select(*earlier.columns), closed.filter("closed > since").select("alarm_id", "archived_at"))


# ---------------------------------------------------------------- reads

def unhandled_alarm_counts(open_alarms: DataFrame) -> DataFrame:
    """Total (level null, always present) and per-level counts of alarms needing handling.

    Status 'active' or 'confirmed' counts; acknowledged alarms still count.
    """
    unhandled = open_alarms.filter(F.col("status").isin("active", "confirmed"))
    per_level = unhandled.groupBy("level").agg(F.count(F.lit(1)).alias("alarm_count"))
    total = unhandled.agg(F.count(F.lit(1)).alias("alarm_count")).select(
        F.lit(None).cast("string").alias("level"), "alarm_count")
    # Normalized alarms always carry a level, so the null level names the total alone.
    return total.unionByName(per_level.filter(F.col("level").isNotNull()))


def equality_filters(df: DataFrame, **equals) -> DataFrame:
    """ANDs ``column == value`` for every given value; None and '' mean not given (0 filters)."""
    for column, value in equals.items():
        if value is None or (isinstance(value, str) and value == ""):
            continue
        df = df.filter(F.col(column) == F.lit(value))
    return df


def search_alarms(open_alarms: DataFrame, devices: DataFrame, device_sn: str | None = None,
                  status: str | None = None, level: str | None = None, code: int | None = None,
                  alarm_type: str | None = None) -> DataFrame:
    """Fleet-wide search of open alarms with serials, newest first; keeps alarms of
    missing devices with a null serial."""
    serials = devices.select(F.col("id").alias("device_id"), "device_sn")
    joined = open_alarms.join(serials, "device_id", "left")
    found = equality_filters(joined, device_sn=device_sn, status=status, level=level, code=code,
                             alarm_type=alarm_type)
    found = found.select("alarm_id", "device_id", "device_sn", "alarm_type", "code", "level",
                         "status", "first_triggered_at", "last_triggered_at", "repeat_count")
    return number_rows(found, [F.col("first_triggered_at").desc(), F.col("alarm_id").asc()])


def scope_to_owners(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Rows of devices someone owns now, with that owner's ``user_id``."""
    owned = devices.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("id").alias("device_id"))
    return df.join(owned, "device_id")


def owner_open_alarms(open_alarms: DataFrame, devices: DataFrame) -> DataFrame:
    rows = scope_to_owners(open_alarms, devices).select(
        "user_id", "alarm_id", "device_id", "alarm_type", "code", "level", "status",
        "first_triggered_at", "last_triggered_at", "repeat_count", "ack")
    return number_rows(rows, [F.col("first_triggered_at").desc(), F.col("alarm_id").asc()],
                       partition_by=["user_id"])


def owner_alarm_history(archive: DataFrame, devices: DataFrame) -> DataFrame:
    rows = scope_to_owners(archive, devices).select(
        "user_id", "alarm_id", "device_id", "alarm_type", "code", "level", "first_triggered_at",
        "cleared_at", "repeat_count", "duration_secs")
    return number_rows(rows, [F.col("first_triggered_at").desc(), F.col("alarm_id").asc()],
                       partition_by=["user_id"])


def _acknowledge(df: DataFrame, hit: Column, by: str, at) -> DataFrame:
    """Sets the acknowledgement on rows where ``hit`` holds and ``ack`` is false."""
    change = hit & ~F.coalesce(F.col("ack"), F.lit(False))
    return df.withColumns({
        "changed": change,
        "ack": F.when(change, F.lit(True)).otherwise(F.col("ack")),
        "ack_by": F.when(change, F.lit(by)).otherwise(F.col("ack_by")),
        "ack_time": F.when(change, ts_lit(at)).otherwise(F.col("ack_time")),
    })


def ack_alarms_by_code(open_alarms: DataFrame, code: int, by: str,
                       as_of: str | dt.datetime) -> DataFrame:
    """Acknowledges every unacknowledged open alarm with ``code``; ``changed`` marks them."""
    return _acknowledge(open_alarms, F.col("code") == F.lit(code), by, as_of)


def ack_alarms_by_device(open_alarms: DataFrame, devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Applies ``(device_sn, code, by, at)`` requests to open alarms of any type.

    A serial matching no device does nothing. When several requests hit one
    alarm, the earliest ``at`` acknowledges it (later ones find it acknowledged).
    """
    targets = (requests.join(devices.select(F.col("id").alias("device_id"), "device_sn"), "device_sn")
               .groupBy("device_id", "code")
               .agg(F.min(F.struct("at", "by")).alias("_req")))
    joined = open_alarms.join(targets, ["device_id", "code"], "left")
    change = F.col("_req").isNotNull() & ~F.coalesce(F.col("ack"), F.lit(False))
    return joined.withColumns({
        "changed": change,
        "ack": F.when(change, F.lit(True)).otherwise(F.col("ack")),
        "ack_by": F.when(change, F.col("_req.by")).otherwise(F.col("ack_by")),
        "ack_time": F.when(change, F.col("_req.at")).otherwise(F.col("ack_time")),
    }).drop("_req")


def archive_critical(open_alarms: DataFrame) -> DataFrame:
    """Open alarms that are critical and cleared, as archive rows.

    Duration is the greater of 1 and the whole seconds from first to last
    trigger. Open alarms are never 'cleared', so this is normally empty.
    """
    moved = open_alarms.filter((F.col("level") == "critical") & (F.col("status") == "cleared"))
    secs = seconds_between(F.col("last_triggered_at"), F.col("first_triggered_at"))
    return moved.withColumn("duration_secs", F.when(secs < 1, F.lit(1).cast("bigint")).otherwise(secs))


def alarm_duration_by_level(archive: DataFrame) -> DataFrame:
    return archive.groupBy("level").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("repeat_count").cast("bigint").alias("raises"),
        F.avg(F.col("duration_secs").cast("double")).alias("mean_duration_secs"),
        F.max("duration_secs").alias("max_duration_secs"),
        F.count_if(F.col("duration_secs") < 0).alias("negative_durations"))


def top_alarm_codes(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (alarm_type, code) groups raised most often, with distinct devices.

    The ranking runs over the grouped result, whose size is the number of
    distinct alarm kinds, and ``TakeOrderedAndProject`` keeps only ``k`` rows
    per partition before the final merge.
    """
    raises = events.filter(~F.col("is_clear"))
    grouped = raises.groupBy("alarm_type", "code").agg(
        F.count(F.lit(1)).alias("raises"), F.count_distinct("device_id").alias("devices"))
    top = grouped.orderBy(F.col("raises").desc(), F.col("alarm_type").asc_nulls_first(),
                          F.col("code").asc_nulls_first()).limit(k)
    rank = Window.orderBy(F.col("raises").desc(), F.col("alarm_type").asc_nulls_first(),
                          F.col("code").asc_nulls_first())
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "alarm_type", "code",
                      "raises", "devices")


def flapping_keys(archive: DataFrame, n: int) -> DataFrame:
    """Alarm keys that closed more than ``n`` episodes on one UTC day, the day of each clear's arrival."""
    return (archive.groupBy(*KEY, F.to_date("archived_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("cycles"), F.sum("repeat_count").cast("bigint").alias("raises"))
            .filter(F.col("cycles") > n))
