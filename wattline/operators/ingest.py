"""Raw envelopes to typed, validated message rows.

Routing and parsing are narrow projections and filters: they never shuffle.
Each kind's conversion rules are written once, as column expressions over the
parsed body, and used both by its normalizer and by :func:`quarantine`, so that
accepted plus quarantined always covers the input.

Rows sharing a ``seq`` are replays of one message. Operators that count
messages drop them with :func:`distinct_messages`; last-arrival merges need not,
because exact copies cannot change a maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.json import Field, any_too_large, drop_fields, fits, with_fields, with_numbers, with_object
from wattline.functions.time import iso_utc_sql
from wattline.session import saved

# The five message kinds a device publishes, as they appear in the topic.
KINDS = ("realtime", "history", "alarm", "para", "rpc_ack")

# Realtime measures in payload order with their stored integer width in bits.
REALTIME_MEASURES: tuple[tuple[str, int], ...] = (
    ("soc", 16), ("soh", 16), ("pv", 32), ("load", 32), ("grid", 32), ("grid_q", 32),
    ("batt", 32), ("ac_v", 32), ("ac_f", 32), ("v_a", 32), ("v_b", 32), ("v_c", 32),
    ("i_a", 32), ("i_b", 32), ("i_c", 32), ("p_a", 32), ("p_b", 32), ("p_c", 32),
    ("q_a", 32), ("q_b", 32), ("q_c", 32), ("e_pv_today", 64), ("e_load_today", 64),
    ("e_charge_today", 64), ("e_discharge_today", 64),
)
SPARK_INT = {16: "smallint", 32: "int", 64: "bigint"}
# Default of a missing or unusable realtime measure: full health, zero for the rest.
REALTIME_DEFAULTS = {"soh": 100}

# Energy counters of a history message; only grid may be negative (export).
ENERGY_MEASURES = ("charge_wh_total", "discharge_wh_total", "pv_wh_total", "grid_wh_total",
                   "load_wh_total")

QUARANTINE_COLUMNS = ("seq", "topic", "received_at", "reason")

# Outcomes a device may report for a command; anything else is recorded as 'error'.
ACK_STATUSES = ("success", "failed", "error", "timeout")

# Alarm statuses a device may send.
ALARM_STATUSES = ("active", "cleared")


def ord_col(prefix: str = "") -> Column:
    """Arrival order ``(received_at, seq)``; seq is unique per message."""
    return F.struct(F.col(f"{prefix}received_at").alias("received_at"),
                    F.col(f"{prefix}seq").alias("seq"))


def distinct_messages(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``: replays of a message are exact copies, so any copy will do.

    Written as a grouping on the key alone (a partial aggregate hashed on one
    column) rather than ``dropDuplicates``, whose rewrite Spark 4.1 mishandles
    when the result later goes through ``exceptAll``.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.first(c).alias(c) for c in others]).select(*df.columns)


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once in a projection.

    Without this, Spark pushes a filter on ``valid`` below the projections and
    re-inlines each field's extraction at every use inside one predicate,
    which both repeats the work and outgrows the generated-code size limit.
    A one-element ``inline`` makes the columns generator output, so later
    filters read the computed values.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


# ---------------------------------------------------------------- routing

def classify_topics(envelopes: DataFrame) -> DataFrame:
    """Adds ``kind``, ``device_id``, ``device_sn`` and ``topic_ok`` from the topic alone.

    A topic is accepted when it has at least three '/' segments, the first is
    'devices', the second is not empty, and the third and the last are the same
    known kind. The second segment is the integer device id, except for
    acknowledgements, which carry the serial as sent.
    """
    second, third = (F.split_part("topic", F.lit("/"), F.lit(n)) for n in (2, 3))
    last = F.substring_index("topic", "/", -1)
    is_ack = last == "rpc_ack"
    device_id = F.when(second.rlike(r"^[0-9]+\z"), F.expr("try_cast(split_part(topic, '/', 2) AS BIGINT)"))
    named = F.startswith("topic", F.lit("devices/")) & (second != "") & last.isin(*KINDS) & (third == last)
    topic_ok = F.coalesce(named & (is_ack | device_id.isNotNull()), F.lit(False))
    return envelopes.withColumns({
        "kind": F.when(topic_ok, last),
        "device_id": F.when(topic_ok & ~is_ack, device_id),
        "device_sn": F.when(topic_ok & is_ack, second),
        "topic_ok": topic_ok,
    })


def topics_of(envelopes: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """:func:`classify_topics` for the messages of some kinds alone.

    An accepted topic ends in its kind, which is quick to test before the whole topic is taken apart.
    As in :func:`evaluated_once`, filters and later steps read what was computed once, here of the topic
    alone, so that columns nobody needs are not read.
    """
    ending = reduce(Column.__or__, [F.endswith("topic", F.lit(f"/{kind}")) for kind in kinds])
    facts = F.inline(F.array(F.struct("kind", "device_id", "device_sn", "topic_ok")))
    return classify_topics(envelopes.filter(ending)).select(*envelopes.columns, facts).filter(F.col("kind").isin(*kinds))


def with_body(classified: DataFrame) -> DataFrame:
    """Adds ``body``, the payload parsed once, and ``body_ok``.

    The body must be one JSON object with no key repeated at any level.
    """
    parsed = with_object(classified, F.when(F.col("topic_ok"), F.col("payload")), "body")
    return evaluated_once(parsed).withColumn("body_ok", F.col("topic_ok") & F.col("body").isNotNull())


def classify_messages(envelopes: DataFrame) -> DataFrame:
    """Every envelope with its topic facts, parsed body, ``topic_ok`` and ``body_ok``."""
    return with_body(classify_topics(envelopes))


def route_messages(envelopes: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Accepted envelopes with their kind and device key.

    With ``kinds``, only those kinds are parsed: the kind comes from the topic,
    so the filter runs before any payload is read. Columns: seq, kind,
    device_id, device_sn, received_at, payload, body (the parsed VARIANT, kept
    so later steps do not parse again).
    """
    topics = (classify_topics(envelopes) if kinds is None else topics_of(envelopes, kinds)).filter("topic_ok")
    return (with_body(topics).filter("body_ok")
            .select("seq", "kind", "device_id", "device_sn", "received_at", "payload", "body"))


def of_kind(routed: DataFrame, kind: str) -> DataFrame:
    return routed.filter(F.col("kind") == kind)


# ---------------------------------------------------------------- rules per kind
#
# Each ``checked_<kind>`` takes accepted rows of that kind (with ``body``) and
# adds the typed value columns and ``valid``, keeping the input columns. The
# normalizers keep the valid rows; quarantine keeps the others. Rules are SQL
# expression text over the extracted fields (see wattline.functions.json).

def _add(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def _all(conditions: list[str]) -> str:
    return "coalesce(" + " AND ".join(f"({c})" for c in conditions) + ", false)"


def checked_realtime(rows: DataFrame) -> DataFrame:
    """The 25 measures, lenient: missing, null or unusable takes the default.

    Valid when soc and soh lie in 0..100 and every measure fits its column.
    """
    names = [n for n, _ in REALTIME_MEASURES]
    df = with_numbers(rows, names)
    values, checks = {}, [f"NOT {any_too_large(names)}"]
    for name, bits in REALTIME_MEASURES:
        f = Field(name)
        value = f"coalesce({f.as_long()}, CAST({REALTIME_DEFAULTS.get(name, 0)} AS BIGINT))"
        checks.append(f"({value} BETWEEN 0 AND 100)" if name in ("soc", "soh")
                      else fits(value, bits) if bits < 64 else "true")
        values[name] = value
    values["valid"] = _all(checks)
    return evaluated_once(drop_fields(_add(df, values)))


def checked_history(rows: DataFrame) -> DataFrame:
    """Five counters, strict, and the event time ``ts``.

    A missing counter is 0; a null or unconvertible one rejects the message, as
    does a negative counter other than grid. A missing, null or empty ``ts``
    means the arrival second; any other value must be an ISO-8601 date-time.
    """
    df = with_fields(rows, [*ENERGY_MEASURES, "ts"], raw=True, numeric=ENERGY_MEASURES)
    values, checks = {}, []
    for name in ENERGY_MEASURES:
        f = Field(name)
        value = f"CASE WHEN NOT {f.present} THEN CAST(0 AS BIGINT) ELSE {f.as_long()} END"
        checks.append(f"{value} IS NOT NULL")
        if name != "grid_wh_total":
            checks.append(f"{value} >= 0")
        values[name] = value
    ts = Field("ts")
    arrival = f"NOT {ts.present} OR {ts.is_null} OR {ts.as_text()} = ''"
    values["_ts"] = (f"CASE WHEN {arrival} THEN date_trunc('SECOND', received_at) "
                     f"ELSE {iso_utc_sql(ts.as_text())} END")
    df = _add(df, values)
    df = _add(df, {"valid": _all(checks + ["_ts IS NOT NULL"])})
    return evaluated_once(drop_fields(df).withColumnRenamed("_ts", "ts"))


def _optional_time(f: Field) -> tuple[str, str]:
    """An optional time field: its UTC value (null when empty) and whether it is acceptable."""
    empty = f"(NOT {f.present} OR {f.is_null} OR {f.as_text()} = '')"
    parsed = iso_utc_sql(f.as_text())
    return f"CASE WHEN NOT {empty} THEN {parsed} END", f"({empty} OR ({parsed}) IS NOT NULL)"


ALARM_KEYS = ["alarm_type", "code", "level", "status", "extra", "remark", "cleared_at",
              "cleared_by", "ack", "ack_by", "ack_time"]
# Alarm keys whose JSON type decides validity or whether the value is kept.
ALARM_TYPED_KEYS = ("alarm_type", "level", "status", "remark", "cleared_by", "ack_by", "ack")
ALARM_EVENT_COLUMNS = ("trigger_at", "alarm_type", "code", "level", "status", "is_clear", "extra",
                       "remark", "cleared_at", "cleared_by", "ack", "ack_by", "ack_time")


def checked_alarms(rows: DataFrame) -> DataFrame:
    """Typed alarm events with the defaults for absent keys.

    Defaults: type 'unknown', code 0, level 'info', extra ``{}``, status
    'active', ack false. A present code must be an integer fitting 32 bits;
    type, level and status must be strings, status exactly 'active' or
    'cleared'; ack must be a JSON boolean; times must parse. The trigger time
    is the arrival second, and a clear without its own time clears then.
    """
    df = with_fields(rows, ALARM_KEYS, typed=ALARM_TYPED_KEYS, raw=True, numeric=("code",))
    f = {k: Field(k) for k in ALARM_KEYS}
    cleared_at, cleared_ok = _optional_time(f["cleared_at"])
    ack_time, ack_time_ok = _optional_time(f["ack_time"])
    df = _add(df, {
        "_code": f"CASE WHEN NOT {f['code'].present} THEN CAST(0 AS BIGINT) ELSE {f['code'].as_long()} END",
        "_status": f"CASE WHEN NOT {f['status'].present} THEN 'active' ELSE {f['status'].string()} END",
        "_cleared_at": cleared_at, "_ack_time": ack_time,
        "_times_ok": f"{cleared_ok} AND {ack_time_ok}",
        "trigger_at": "date_trunc('SECOND', received_at)",
    })
    string_or_absent = [f"(NOT {f[k].present} OR {f[k].is_string})" for k in ("alarm_type", "level")]
    valid = _all(["_code IS NOT NULL", fits("_code", 32),
                  *string_or_absent, f"_status IN {ALARM_STATUSES}",
                  f"(NOT {f['ack'].present} OR {f['ack'].is_bool})", "_times_ok"])
    is_clear = "coalesce(_status = 'cleared', false)"
    df = _add(df, {
        "alarm_type": f"CASE WHEN {f['alarm_type'].present} THEN {f['alarm_type'].string()} ELSE 'unknown' END",
        "code": f"CAST(CASE WHEN {fits('_code', 32)} THEN _code END AS INT)",
        "level": f"CASE WHEN {f['level'].present} THEN {f['level'].string()} ELSE 'info' END",
        "status": "_status",
        "is_clear": is_clear,
        "extra": f"CASE WHEN {f['extra'].present} THEN to_json({f['extra'].raw}) ELSE '{{}}' END",
        "remark": f["remark"].string(),
        "cleared_at": f"coalesce(_cleared_at, CASE WHEN {is_clear} THEN trigger_at END)",
        "cleared_by": f["cleared_by"].string(),
        "ack": f"CASE WHEN {f['ack'].present} THEN try_variant_get({f['ack'].raw}, '$', 'boolean') "
               f"ELSE false END",
        "ack_by": f["ack_by"].string(),
        "ack_time": "_ack_time",
        "valid": valid,
    })
    return evaluated_once(drop_fields(df).drop("_code", "_status", "_cleared_at", "_ack_time",
                                               "_times_ok"))


def checked_params(rows: DataFrame) -> DataFrame:
    """``updated_at`` from the body when the key is present (it must then be a
    date-time), else the arrival second; ``para`` is the whole body as text."""
    df = with_fields(rows, ["updated_at"], raw=True)
    upd = Field("updated_at")
    df = _add(df, {"para": "payload", "_updated_at": (
        f"CASE WHEN NOT {upd.present} THEN date_trunc('SECOND', received_at) "
        f"ELSE {iso_utc_sql(upd.as_text())} END")})
    df = drop_fields(df).withColumnRenamed("_updated_at", "updated_at")
    return evaluated_once(df.withColumn("valid", F.col("updated_at").isNotNull()))


def checked_acks(rows: DataFrame) -> DataFrame:
    """``response_id`` must be a non-empty string; unknown statuses become 'error'."""
    df = with_fields(rows, ["response_id", "status", "message"], typed=("response_id", "message"), raw=True)
    rid, status, message = Field("response_id"), Field("status"), Field("message")
    df = _add(df, {
        "request_id": rid.string(),
        "_status": f"CASE WHEN {status.as_text()} IN {ACK_STATUSES} THEN {status.as_text()} ELSE 'error' END",
        "_message": message.text(),
        "valid": f"coalesce({rid.string()} != '', false)",
    })
    df = drop_fields(df)
    df = df.drop(*[c for c in ("status", "message") if c in df.columns])
    return evaluated_once(df.withColumnsRenamed({"_status": "status", "_message": "message"}))


CHECKS = {"realtime": checked_realtime, "history": checked_history, "alarm": checked_alarms,
          "para": checked_params, "rpc_ack": checked_acks}


def checked_messages(envelopes: DataFrame, kind: str) -> DataFrame:
    """Every message whose topic names ``kind``, with ``body_ok``, its typed values and ``valid``.

    What a kind accepts and what it rejects both come from these rows, so each payload is parsed once.
    """
    checked = CHECKS[kind](with_body(topics_of(envelopes, (kind,)))).drop("body", "payload")
    return checked.withColumn("valid", F.col("body_ok") & F.col("valid"))


def accepted(checked: DataFrame, kind: str) -> DataFrame:
    """The valid rows of :func:`checked_messages`, as the normalizer of the kind gives them."""
    return _values_of(checked.filter("valid"), kind)


# ---------------------------------------------------------------- normalizers

def _values_of(checked: DataFrame, kind: str) -> DataFrame:
    columns = {"realtime": [F.col(n).cast(SPARK_INT[b]).alias(n) for n, b in REALTIME_MEASURES],
               "history": ["ts", *ENERGY_MEASURES], "alarm": ALARM_EVENT_COLUMNS, "para": ["para", "updated_at"],
               "rpc_ack": ["request_id", "status", "message"]}
    return checked.select("seq", "device_sn" if kind == "rpc_ack" else "device_id", "received_at", *columns[kind])


def normalize_realtime(routed: DataFrame) -> DataFrame:
    """Valid realtime readings: seq, device_id, received_at and the 25 measures."""
    return _values_of(checked_realtime(of_kind(routed, "realtime")).filter("valid"), "realtime")


def normalize_history(routed: DataFrame) -> DataFrame:
    """Valid energy rows: seq, device_id, received_at, ts and the five counters."""
    return _values_of(checked_history(of_kind(routed, "history")).filter("valid"), "history")


def normalize_alarm_events(routed: DataFrame) -> DataFrame:
    """Valid raise and clear events: seq, device_id, received_at and the event fields."""
    return _values_of(checked_alarms(of_kind(routed, "alarm")).filter("valid"), "alarm")


def normalize_params(routed: DataFrame) -> DataFrame:
    """Whole parameter documents: ``para`` is the entire body as JSON text."""
    return _values_of(checked_params(of_kind(routed, "para")).filter("valid"), "para")


def normalize_rpc_acks(routed: DataFrame) -> DataFrame:
    """Valid acknowledgements: seq, device_sn (as in the topic), received_at,
    request_id, status, message."""
    return _values_of(checked_acks(of_kind(routed, "rpc_ack")).filter("valid"), "rpc_ack")


# ---------------------------------------------------------------- known devices

def first_valid_reports(realtime: DataFrame, history: DataFrame) -> DataFrame:
    """Per device, the arrival order of its first valid realtime or history message.

    The aggregate is partial, so a device with a huge share of the traffic
    costs one row per input partition before the shuffle.
    """
    both = (realtime.select("device_id", "received_at", "seq")
            .unionByName(history.select("device_id", "received_at", "seq")))
    return both.groupBy("device_id").agg(F.min(ord_col()).alias("first_ord"))


def new_device_reports(envelopes: DataFrame, devices: DataFrame) -> DataFrame:
    """:func:`first_valid_reports` of the devices that the registry lacks.

    Only these make a device known or add it to the registry, so messages of registered
    devices are told by their topic and not parsed.
    """
    kinds = ("realtime", "history")
    registered = devices.select(F.col("id").alias("device_id"))
    new = saved(topics_of(envelopes, kinds).select("device_id").distinct().join(registered, "device_id", "left_anti"))
    reports = topics_of(envelopes, kinds).join(new, "device_id", "left_semi").select(*envelopes.columns)
    return first_valid_reports(*[accepted(checked_messages(reports, kind), kind) for kind in kinds])


def known_devices(devices: DataFrame, first_reports: DataFrame) -> DataFrame:
    """``device_id, registered, first_ord``: what makes a device known at a message."""
    reg = devices.select(F.col("id").alias("device_id")).distinct().withColumn("registered", F.lit(True))
    return (reg.join(first_reports, "device_id", "full_outer")
            .select("device_id", F.coalesce("registered", F.lit(False)).alias("registered"),
                    "first_ord"))


def with_known(events: DataFrame, known: DataFrame) -> DataFrame:
    """Adds ``known``: the device is registered, or reported validly at or before the event."""
    joined = events.join(known, "device_id", "left")
    is_known = F.coalesce(F.col("registered"), F.lit(False)) | F.coalesce(
        F.col("first_ord") <= ord_col(), F.lit(False))
    return joined.withColumn("known", is_known).drop("registered", "first_ord")


def known_events(events: DataFrame, known: DataFrame) -> DataFrame:
    return with_known(events, known).filter("known").drop("known")


# ---------------------------------------------------------------- quarantine

def rejected(checked: DataFrame, kind: str, known: DataFrame | None) -> DataFrame:
    """The rows of :func:`checked_messages` that are not accepted, with the first reason."""
    reason = F.when(~F.col("body_ok"), F.lit("body")).when(~F.col("valid"), F.lit("value"))
    rows = checked.select("seq", "topic", "received_at", "device_id", "body_ok", "valid")
    if kind in ("alarm", "para"):
        rows = with_known(rows, known)
        reason = reason.when(~F.col("known"), F.lit("unknown_device"))
    else:
        rows = rows.filter("not valid")
    return rows.withColumn("reason", reason).filter("reason is not null").select(*QUARANTINE_COLUMNS)


def _quarantined(envelopes: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Messages without an accepted topic, whose payload is never parsed, and the ``parts``, each once."""
    topics = classify_topics(envelopes).filter("not topic_ok").withColumn("reason", F.lit("topic"))
    return distinct_messages(reduce(DataFrame.unionByName, parts, topics.select(*QUARANTINE_COLUMNS)))


def quarantine(envelopes: DataFrame, known: DataFrame, checked: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every rejected message once, with the first reason that applies.

    Reasons in order: 'topic', 'body', 'value' (the kind's rules reject it) and
    'unknown_device' (a valid alarm or parameter message from a device that is
    neither registered nor reported validly at or before it). Only the rows
    that need the device check are joined. Columns: seq, topic, received_at,
    reason. ``checked`` may hold the :func:`checked_messages` of every kind.
    """
    checked = checked or {kind: checked_messages(envelopes, kind) for kind in KINDS}
    return _quarantined(envelopes, [rejected(checked[kind], kind, known) for kind in KINDS])


def quarantine_with_registry(envelopes: DataFrame, devices: DataFrame) -> DataFrame:
    """:func:`quarantine` for a batch that also decides which devices are known.

    Realtime and history rows are checked once: one aggregate keyed by device
    and, for a rejected message only, its seq, yields both each device's first
    valid arrival (which makes the device known) and one row per rejected
    message. It is written down, as both are read from it.
    """
    reports = reduce(DataFrame.unionByName, [
        checked_messages(envelopes, kind).select("seq", "topic", "received_at", "device_id", "body_ok", "valid")
        for kind in ("realtime", "history")])
    summary = saved(reports.groupBy("device_id", F.when(~F.col("valid"), F.col("seq")).alias("bad_seq")).agg(
        F.min(ord_col()).alias("first_ord"), F.first("topic").alias("topic"),
        F.first("received_at").alias("received_at"), F.first("body_ok").alias("body_ok")))
    known = known_devices(devices, summary.filter("bad_seq is null").groupBy("device_id").agg(
        F.min("first_ord").alias("first_ord")))
    reason = F.when(F.col("body_ok"), F.lit("value")).otherwise(F.lit("body"))
    parts = [summary.filter("bad_seq is not null").select(F.col("bad_seq").alias("seq"), "topic", "received_at", reason.alias("reason"))]
    parts += [rejected(checked_messages(envelopes, kind), kind, known) for kind in ("alarm", "para", "rpc_ack")]
    return _quarantined(envelopes, parts)
