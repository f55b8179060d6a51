"""A plain-Python, one-message-at-a-time model of the ingest rules.

It applies messages in arrival order the way a single-threaded consumer would,
and serves as the brute-force oracle for the set-based Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import json
import re

KINDS = ("realtime", "history", "alarm", "para", "rpc_ack")
REALTIME = [("soc", 16), ("soh", 16), ("pv", 32), ("load", 32), ("grid", 32), ("grid_q", 32),
            ("batt", 32), ("ac_v", 32), ("ac_f", 32), ("v_a", 32), ("v_b", 32), ("v_c", 32),
            ("i_a", 32), ("i_b", 32), ("i_c", 32), ("p_a", 32), ("p_b", 32), ("p_c", 32),
            ("q_a", 32), ("q_b", 32), ("q_c", 32), ("e_pv_today", 64), ("e_load_today", 64),
            ("e_charge_today", 64), ("e_discharge_today", 64)]
ENERGY = ["charge_wh_total", "discharge_wh_total", "pv_wh_total", "grid_wh_total", "load_wh_total"]
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")
INT_TEXT = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*")
MISSING = object()


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise _Dup(k)
        out[k] = v
    return out


def parse_body(payload):
    try:
        obj = json.loads(payload, object_pairs_hook=_no_dups,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    return obj if isinstance(obj, dict) else None


def route(topic: str):
    """(kind, device_id, device_sn) or None."""
    parts = topic.split("/")
    if len(parts) < 3 or parts[0] != "devices" or parts[1] == "":
        return None
    if parts[2] != parts[-1] or parts[2] not in KINDS:
        return None
    if parts[2] == "rpc_ack":
        return parts[2], None, parts[1]
    if not re.fullmatch(r"[0-9]+", parts[1]) or int(parts[1]) > (1 << 63) - 1:
        return None
    return parts[2], int(parts[1]), None


def to_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        return int(v)
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        return int(v.strip())
    return None


def fits(v, bits):
    return -(1 << (bits - 1)) <= v <= (1 << (bits - 1)) - 1


def parse_ts(text):
    if not isinstance(text, str) or not ISO.fullmatch(text):
        return None
    t = text.replace(" ", "T", 1)
    zone = "+00:00"
    if t.endswith("Z"):
        t = t[:-1]
    elif re.search(r"[+-][0-9]{2}:[0-9]{2}$", t):
        t, zone = t[:-6], t[-6:]
    if "." in t:
        head, frac = t.split(".")
        t = head + "." + (frac + "000000")[:6]
    try:
        return dt.datetime.fromisoformat(t + zone).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def second(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)


def normalize(kind, body, received_at):
    """(valid, values) for one accepted message."""
    if kind == "realtime":
        values, ok = {}, True
        for name, bits in REALTIME:
            raw = body.get(name)
            v = to_int(raw) if raw is not None else None
            if v is None:
                v = 100 if name == "soh" else 0
            if name in ("soc", "soh"):
                ok = ok and 0 <= v <= 100
            else:
                ok = ok and fits(v, bits)
            values[name] = v
        return ok, values
    if kind == "history":
        values, ok = {}, True
        for name in ENERGY:
            if name not in body:
                v = 0
            else:
                v = to_int(body[name]) if body[name] is not None else None
                if v is None or not fits(v, 64):
                    ok = False
                    v = 0
                if name != "grid_wh_total" and v < 0:
                    ok = False
            values[name] = v
        raw = body.get("ts", MISSING)
        if raw is MISSING or raw is None or raw == "":
            values["ts"] = second(received_at)
        else:
            values["ts"] = parse_ts(raw if isinstance(raw, str) else json.dumps(raw))
            ok = ok and values["ts"] is not None
        return ok, values
    if kind == "alarm":
        ok = True

        def text_or(key, default):
            nonlocal ok
            if key not in body:
                return default
            if not isinstance(body[key], str):
                ok = False
                return None
            return body[key]

        alarm_type = text_or("alarm_type", "unknown")
        level = text_or("level", "info")
        status = text_or("status", "active")
        ok = ok and status in ("active", "cleared")
        code = 0
        if "code" in body:
            code = to_int(body["code"]) if body["code"] is not None else None
            ok = ok and code is not None and fits(code, 32)
        ack = False
        if "ack" in body:
            ok = ok and isinstance(body["ack"], bool)
            ack = body["ack"] if isinstance(body["ack"], bool) else None

        def when(key):
            nonlocal ok
            raw = body.get(key)
            if raw is None or raw == "":
                return None
            parsed = parse_ts(raw if isinstance(raw, str) else json.dumps(raw))
            ok = ok and parsed is not None
            return parsed

        trigger = second(received_at)
        is_clear = status == "cleared"
        cleared_at = when("cleared_at")
        if cleared_at is None and is_clear:
            cleared_at = trigger
        values = {"trigger_at": trigger, "alarm_type": alarm_type, "code": code, "level": level,
                  "status": status, "is_clear": is_clear,
                  "extra": body.get("extra", {}),
                  "remark": body.get("remark") if isinstance(body.get("remark"), str) else None,
                  "cleared_at": cleared_at,
                  "cleared_by": body.get("cleared_by") if isinstance(body.get("cleared_by"), str) else None,
                  "ack": ack,
                  "ack_by": body.get("ack_by") if isinstance(body.get("ack_by"), str) else None,
                  "ack_time": when("ack_time")}
        return ok, values
    if kind == "para":
        if "updated_at" not in body:
            return True, {"updated_at": second(received_at)}
        raw = body["updated_at"]
        parsed = parse_ts(raw) if isinstance(raw, str) else None
        return parsed is not None, {"updated_at": parsed}
    if kind == "rpc_ack":
        rid = body.get("response_id")
        status = body.get("status")
        message = body.get("message")
        if message is not None and not isinstance(message, str):
            message = json.dumps(message)
        return isinstance(rid, str) and rid != "", {
            "request_id": rid, "status": status if status in ("success", "failed", "error", "timeout")
            else "error", "message": message}
    raise ValueError(kind)


def as_utc(ts):
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


class FleetModel:
    """Applies envelopes one at a time, in arrival order, to in-memory tables."""

    def __init__(self, devices, rpc_log=None):
        self.devices = {d["id"]: dict(d) for d in devices}
        self.serial = {d["id"]: d["device_sn"] for d in devices}
        self.first_seen = {}
        self.snapshot, self.history, self.params = {}, {}, {}
        self.open, self.archive, self.quarantine = {}, [], {}
        self.rows = {}
        self.rpc = {r["id"]: dict(r) for r in (rpc_log or [])}

    def known(self, device_id, ord_):
        return device_id in self.devices or (device_id in self.first_seen
                                             and self.first_seen[device_id] <= ord_)

    def run(self, envelopes):
        seen = set()
        rows = sorted(envelopes, key=lambda e: (as_utc(e["received_at"]), e["seq"]))
        # first pass: first valid realtime/history report per device
        parsed = []
        for e in rows:
            if e["seq"] in seen:
                continue
            seen.add(e["seq"])
            r = route(e["topic"])
            if r is None:
                self.quarantine[e["seq"]] = "topic"
                continue
            body = parse_body(e["payload"])
            if body is None:
                self.quarantine[e["seq"]] = "body"
                continue
            ok, values = normalize(r[0], body, as_utc(e["received_at"]))
            if not ok:
                self.quarantine[e["seq"]] = "value"
                continue
            ord_ = (as_utc(e["received_at"]), e["seq"])
            parsed.append((ord_, r, values, e))
            if r[0] in ("realtime", "history") and r[1] not in self.first_seen:
                self.first_seen[r[1]] = ord_
        for ord_, (kind, device_id, device_sn), values, e in parsed:
            getattr(self, f"_{kind}")(ord_, device_id, device_sn, values, e)
        return self

    def _realtime(self, ord_, device_id, _sn, values, _e):
        self.snapshot[device_id] = {"device_id": device_id, "updated_at": ord_[0], **values}

    def _history(self, ord_, device_id, _sn, values, _e):
        ts = values["ts"]
        self.history[(device_id, ts)] = {"device_id": device_id, "ts": ts,
                                         **{m: values[m] for m in ENERGY}}

    def _para(self, ord_, device_id, _sn, values, e):
        if not self.known(device_id, ord_):
            self.quarantine[e["seq"]] = "unknown_device"
            return
        self.params[device_id] = {"device_id": device_id, "para": json.loads(e["payload"]),
                                  "updated_at": values["updated_at"]}

    def _alarm(self, ord_, device_id, _sn, v, e):
        if not self.known(device_id, ord_):
            self.quarantine[e["seq"]] = "unknown_device"
            return
        key = (device_id, v["alarm_type"], v["code"])
        current = self.open.get(key)
        if v["is_clear"]:
            if current is not None:
                row = dict(current, status="cleared", cleared_at=v["cleared_at"], cleared_by=v["cleared_by"],
                           archived_at=ord_[0])
                micros = (row["cleared_at"] - row["first_triggered_at"]) // dt.timedelta(microseconds=1)
                row["duration_secs"] = int(micros / 1_000_000)
                self.archive.append(row)
                del self.open[key]
            return
        attrs = {k: v[k] for k in ("level", "extra", "remark", "cleared_at", "cleared_by", "ack",
                                   "ack_by", "ack_time")}
        if current is None:
            self.open[key] = {"alarm_id": e["seq"], "device_id": device_id, "alarm_type": v["alarm_type"],
                              "code": v["code"], "status": "active", "first_triggered_at": v["trigger_at"],
                              "last_triggered_at": v["trigger_at"], "repeat_count": 1, **attrs}
        else:
            current.update(attrs)
            current["last_triggered_at"] = v["trigger_at"]
            current["repeat_count"] += 1

    def _rpc_ack(self, ord_, _id, device_sn, v, _e):
        for row in self.rpc.values():
            if (row["status"] == "pending" and row["request_id"] == v["request_id"]
                    and self.serial.get(row["device_id"]) == device_sn
                    and ord_[0] >= as_utc(row["created_at"])):
                row["status"] = v["status"]
                row["confirmed_at"] = ord_[0]
                if v["message"] is not None:
                    row["message"] = v["message"]
