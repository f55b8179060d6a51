"""Commands, firmware, ownership, accounts and retention: boundary cases and brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq
import pytest

from conftest import utc
from wattline.operators import accounts, commands, firmware, ownership, retention
from wattline.operators.fleet import online_flag
from wattline.plans import accounts as account_jobs
from wattline.plans import catalog as catalog_jobs


# ---------------------------------------------------------------- commands

def test_first_reply_wins_and_null_message_keeps_old(spark):
    log = spark.createDataFrame(
        [(1, 5, "user", "R1", "control_mode", "auto", "pending", "change", utc(2026, 1, 1), None)],
        "id bigint, device_id bigint, operator string, request_id string, para_name string, para_value string, "
        "status string, message string, created_at timestamp, confirmed_at timestamp")
    devices = spark.createDataFrame([(5, "SN0005")], "id bigint, device_sn string")
    acks = spark.createDataFrame(
        [(10, "SN0005", utc(2026, 1, 1, 0, 0, 1), "R1", "failed", None),
         (11, "SN0005", utc(2026, 1, 1, 0, 0, 2), "R1", "success", "ok"),
         (12, "5", utc(2026, 1, 1, 0, 0, 3), "R1", "success", "ok"),
         (13, "SN0005", utc(2025, 12, 31), "R9", "success", None)],
        "seq bigint, device_sn string, received_at timestamp, request_id string, status string, message string")
    row = commands.reconcile_rpc(log, acks, devices).collect()[0]
    assert (row.status, row.message, row.confirmed_at) == ("failed", "change", dt.datetime(2026, 1, 1, 0, 0, 1))
    reasons = {r.seq: r.reason for r in commands.unmatched_rpc_acks(log, acks, devices).collect()}
    assert reasons == {11: "late_or_repeat", 12: "serial_mismatch", 13: "no_request"}


def test_request_ids_are_epoch_seconds_and_four_capitals(spark):
    df = spark.createDataFrame([(0, utc(2026, 1, 1)), (27, utc(2026, 1, 1))], "seq bigint, at timestamp")
    ids = [r.rid for r in df.select(commands.request_id(df.at, df.seq).alias("rid")).collect()]
    assert ids == ["1767225600AAAA", "1767225600AABB"]


def test_admission_rules(spark):
    users = spark.createDataFrame([(1, "ann", "user"), (2, "bob", "admin"), (3, "sam", "support")],
                                  "id bigint, username string, role string")
    devices = spark.createDataFrame([(10, "SN0010", 1), (11, "SN0011", None)],
                                    "id bigint, device_sn string, user_id bigint")
    reqs = spark.createDataFrame(
        [(1, utc(2026, 1, 1), 1, "SN0010", "control_mode", "auto", None),
         (2, utc(2026, 1, 1), 1, "SN0010", "charge_power", "5", ""),
         (3, utc(2026, 1, 1), 1, "sn0010", "control_mode", "auto", "hi"),
         (4, utc(2026, 1, 1), 2, "SN0011", "charge_power", "5", None),
         (5, utc(2026, 1, 1), 3, "SN0011", "charge_power", "5", None),
         (6, utc(2026, 1, 1), 99, "SN0011", "control_mode", "auto", None)],
        "seq bigint, requested_at timestamp, user_id bigint, device_sn string, para_name string, "
        "para_value string, message string")
    user = {r.seq: r for r in commands.admit_user_commands(reqs, users, devices).collect()}
    assert [user[i].outcome for i in range(1, 7)] == ["logged", "forbidden_param", "not_found",
                                                      "forbidden_role", "forbidden_role", "forbidden_role"]
    assert user[1].message == "user change control_mode = auto" and user[1].operator == "user"
    assert user[2].device_id is None and user[2].status is None
    staff = {r.seq: r for r in commands.admit_staff_commands(reqs, users, devices).collect()}
    assert staff[4].outcome == "logged" and staff[4].operator == "bob"
    assert staff[4].message == "change charge_power = 5"
    assert staff[5].outcome == "forbidden_role" and staff[1].outcome == "forbidden_role"


# ---------------------------------------------------------------- firmware

CATALOG = ("id bigint, device_type string, version string, filename string, file_size int, md5 string, "
           "sha256 string, notes string, release_notes string, status string, is_active boolean, "
           "force_update boolean, min_hardware_version string, download_count bigint, uploaded_at timestamp, "
           "uploaded_by string, deprecated_at timestamp")


def image(i, version, hw, uploaded, status="released", active=True):
    return (i, "HX-5K", version, f"HX-5K-{version}.bin", 1, "m", "s", None, None, status, active, False, hw, 0,
            uploaded, "ops", None)


def test_latest_firmware_rules(spark):
    catalog = spark.createDataFrame([
        image(1, "1.9.0-20250301", "V1.0", utc(2025, 1, 1)),
        image(2, "1.10.0-20250101", "V1.9", utc(2025, 1, 2)),
        image(3, "2.0.0-20250301", "V2.0", utc(2025, 1, 3)),
        image(4, "2.0.0-20250101", "V2.5", utc(2025, 2, 1)),
        image(5, "9.0.0-20250101", "V1.0", utc(2025, 2, 1), status="testing"),
    ], CATALOG)
    checks = spark.createDataFrame(
        [(1, " hx-5k ", " v1.0 ", "1.9.0-20250301"), (2, "HX-5K", "V2.0", "2.0.0-20250101"),
         (3, "HX-5K", "V3", None), (4, "HX-5K", "V1.0", "bad")],
        "seq bigint, device_type string, hardware_version string, current_version string")
    latest = {r.seq: r for r in firmware.latest_firmware(checks, catalog).collect()}
    assert latest[1].latest_version == "1.10.0-20250101" and latest[1].download_url == "/ota/HX-5K-1.10.0-20250101.bin"
    assert latest[2].firmware_id == 4  # same version, later upload wins
    assert set(latest) == {1, 2, 4}
    plan = {r.seq: r.has_update for r in firmware.firmware_update_plan(checks, catalog).collect()}
    assert plan == {1: True, 2: False, 4: False}
    staging = firmware.latest_staging_firmware(checks, catalog, "testing").collect()
    assert {(r.seq, r.firmware_id) for r in staging} == {(1, 5), (4, 5)}


def test_upload_validation_and_manifest(spark, odd_dir):
    uploads = pq.read_table(os.path.join(odd_dir, "firmware_uploads.parquet")).to_pylist()
    got = {r.seq: r for r in catalog_jobs.validate_firmware_uploads(spark, odd_dir).collect()}
    import re
    for u in uploads:
        version = (u["version"] or "").strip()
        hw = (u["min_hardware_version"] or "").strip().upper()
        dtype = (u["device_type"] or "").strip().upper()
        if u["status"] not in ("draft", "testing", "released", "deprecated"):
            reason = "status"
        elif not (u["filename"] or "").lower().endswith(".bin"):
            reason = "filename"
        elif not re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+-[0-9]{8}", version):
            reason = "version"
        elif not re.fullmatch(r"V[0-9]+\.[0-9]+", hw):
            reason = "hardware_version"
        elif not u["content"]:
            reason = "empty"
        elif not dtype:
            reason = "device_type"
        else:
            reason = None
        assert got[u["seq"]].reason == reason, u["seq"]
        if reason is None:
            assert got[u["seq"]].filename == f"{dtype}-{version}.bin"
    manifest = {r.seq: r for r in catalog_jobs.firmware_manifest(spark, odd_dir).collect()}
    for u in uploads:
        if u["content"] and u["filename"].lower().endswith(".bin"):
            assert manifest[u["seq"]].md5 == hashlib.md5(u["content"]).hexdigest()
            assert manifest[u["seq"]].sha256 == hashlib.sha256(u["content"]).hexdigest()
            assert manifest[u["seq"]].file_size == len(u["content"])
        else:
            assert u["seq"] not in manifest


def test_status_changes_stamp_and_clear(spark):
    catalog = spark.createDataFrame([
        image(1, "1.0.0-20250101", "V1.0", utc(2025, 1, 1), status="testing"),
        image(2, "1.1.0-20250101", "V1.0", utc(2025, 1, 1), status="deprecated"),
        image(3, "1.2.0-20250101", "V1.0", utc(2025, 1, 1))], CATALOG)
    changes = firmware.status_changes(catalog, {"testing": "deprecated", "deprecated": "released"},
                                      "2026-07-01T00:00:00Z")
    out = {r.id: r for r in firmware.set_firmware_status(catalog, changes).collect()}
    assert (out[1].status, out[1].deprecated_at) == ("deprecated", dt.datetime(2026, 7, 1))
    assert (out[2].status, out[2].deprecated_at) == ("released", None)
    assert (out[3].status, out[3].deprecated_at) == ("released", None)


# ---------------------------------------------------------------- ownership and accounts

def test_first_claimant_binds(spark):
    devices = spark.createDataFrame([(10, "SN0010", None)], "id bigint, device_sn string, user_id bigint")
    reqs = spark.createDataFrame(
        [(1, utc(2026, 1, 1, 0, 0, 1), 1, "SN0010", "bind"), (2, utc(2026, 1, 1, 0, 0, 2), 2, "SN0010", "bind"),
         (3, utc(2026, 1, 1, 0, 0, 3), 1, "SN0010", "bind"), (3, utc(2026, 1, 1, 0, 0, 3), 1, "SN0010", "bind"),
         (4, utc(2026, 1, 1, 0, 0, 4), 1, "SN9999", "bind")],
        "seq bigint, requested_at timestamp, user_id bigint, device_sn string, action string")
    out = {r.seq: r.outcome for r in ownership.bind_devices(devices, reqs).collect()}
    assert out == {1: "bound", 2: "conflict", 3: "already_yours", 4: "not_found"}


def test_mixed_requests_fold_in_order(spark):
    devices = spark.createDataFrame([(10, "SN0010", 5), (11, "SN0011", None)],
                                    "id bigint, device_sn string, user_id bigint")
    reqs = spark.createDataFrame(
        [(1, utc(2026, 1, 1, 0, 0, 1), 6, "SN0010", "unbind"), (2, utc(2026, 1, 1, 0, 0, 2), 5, "SN0010", "unbind"),
         (3, utc(2026, 1, 1, 0, 0, 3), 6, "SN0010", "bind"), (4, utc(2026, 1, 1, 0, 0, 4), 5, "SN0010", "bind")],
        "seq bigint, requested_at timestamp, user_id bigint, device_sn string, action string")
    final, outcomes = ownership.apply_ownership_requests(devices, reqs)
    assert {r.id: (r.user_id, r.changes) for r in final.collect()} == {10: (6, 2), 11: (None, 0)}
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "not_yours", 2: "unbound", 3: "bound",
                                                              4: "conflict"}
    unbind = {r.seq: r.outcome for r in ownership.unbind_devices(devices, reqs).collect()}
    assert unbind == {1: "not_yours", 2: "unbound"}


def sequential_signups(attempts, codes, users):
    """One attempt at a time, the way a registration service would handle them."""
    emails = {u["email"] for u in users}
    names = {u["username"] for u in users}
    codes = [dict(c) for c in codes]
    out = {}
    for a in sorted(attempts, key=lambda a: (a["attempted_at"], a["seq"])):
        mine = [c for c in codes if c["purpose"] == "register" and c["email"] == a["email"]
                and c["created_at"] <= a["attempted_at"]]
        code = max(mine, key=lambda c: (c["created_at"], c["id"])) if mine else None
        if code is None:
            outcome = "no_code"
        elif code["used"]:
            outcome = "used"
        elif code["expires_at"] < a["attempted_at"]:
            outcome = "expired"
        elif code["code"] != a["code"]:
            outcome = "wrong_code"
        elif a["email"] in emails:
            outcome = "email_taken"
        elif a["username"] in names:
            outcome = "username_taken"
        else:
            outcome = "accepted"
            emails.add(a["email"])
            names.add(a["username"])
            for c in codes:
                if c["purpose"] == "register" and c["email"] == a["email"] and c["code"] == a["code"]:
                    c["used"] = True
        out[a["seq"]] = (outcome, code["id"] if code else None)
    return out


def test_signups_match_sequential_model(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        load = lambda n: pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pylist()
        want = sequential_signups(load("signup_attempts"), load("email_codes"), load("users"))
        got = {r.seq: (r.outcome, r.code_id) for r in account_jobs.audit_signups(spark, folder).collect()}
        assert got == want


def test_resolve_accounts_exact_match(spark):
    users = spark.createDataFrame([(1, "ann", "ann@x", "user"), (2, "ann@x", "b@x", "admin")],
                                  "id bigint, username string, email string, role string")
    ids = spark.createDataFrame([("ann@x",), ("ANN",), (None,)], "identifier string")
    got = sorted((r.identifier, r.user_id) for r in accounts.resolve_accounts(ids, users).collect())
    assert got == [("ann@x", 1), ("ann@x", 2)]


# ---------------------------------------------------------------- retention and freshness

def test_cutoffs_are_inclusive(spark):
    rows = spark.createDataFrame([(1, utc(2026, 4, 1, 23, 59, 59)), (2, utc(2026, 4, 1, 23, 59, 58))],
                                 "alarm_id bigint, archived_at timestamp")
    kept = [r.alarm_id for r in retention.expire_alarm_history(rows, "2026-06-30T23:59:59Z", 90).collect()]
    assert kept == [1]


def test_online_window_is_inclusive(spark):
    df = spark.createDataFrame([(1, utc(2026, 1, 1, 0, 0, 0)), (2, utc(2025, 12, 31, 23, 59, 59, 999999)),
                                (3, utc(2026, 1, 1, 0, 1, 5)), (4, None)], "id bigint, updated_at timestamp")
    flags = {r.id: r.online for r in df.select("id", online_flag(df.updated_at, "2026-01-01T00:01:00Z", 60)
                                                .alias("online")).collect()}
    assert flags == {1: True, 2: False, 3: True, 4: False}


def sequential_ownership(devices, requests):
    """One request at a time, in order, per device."""
    owner = {sn: uid for _, sn, uid in devices}
    changes = {sn: 0 for _, sn, _ in devices}
    outcomes = {}
    seen = set()
    for seq, at, user, sn, action in sorted(requests, key=lambda r: (r[1], r[0])):
        if seq in seen:
            continue
        seen.add(seq)
        if sn not in owner:
            outcomes[seq] = "not_found"
            continue
        current = owner[sn]
        if action == "bind":
            outcome = "bound" if current is None else ("already_yours" if current == user else "conflict")
            if current is None:
                owner[sn], changes[sn] = user, changes[sn] + 1
        elif action == "unbind":
            outcome = "unbound" if current == user else "not_yours"
            if current == user:
                owner[sn], changes[sn] = None, changes[sn] + 1
        else:
            outcome = "ignored"
        outcomes[seq] = outcome
    return owner, changes, outcomes


@pytest.mark.parametrize("chunk_rows", [7, 100_000])
def test_busy_device_equals_one_request_at_a_time(spark, chunk_rows):
    import random
    rng = random.Random(7)
    devices = [(i, f"SN{i:04d}", rng.choice([None, 1, 2, 3])) for i in range(6)]
    requests = []
    for seq in range(1, 2001):
        # made-up requests: device 0 takes most of them, SN0006 is unknown
        d = 0 if rng.random() < 0.6 else rng.randrange(1, 7)
        requests.append((seq, utc(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(50000)),
                         rng.choice([1, 2, 3, 4]), f"SN{d:04d}", rng.choice(["bind", "unbind", "bind"])))
    requests += requests[:15]
    dev = spark.createDataFrame(devices, "id bigint, device_sn string, user_id bigint")
    req = spark.createDataFrame(requests, "seq bigint, requested_at timestamp, user_id bigint, "
                                          "device_sn string, action string")
    final, outcomes = ownership.apply_ownership_requests(dev, req, chunk_rows=chunk_rows)
    owner, changes, want = sequential_ownership(devices, requests)
    assert {r.device_sn: (r.user_id, r.changes) for r in final.collect()} == \
        {sn: (owner[sn], changes[sn]) for sn in owner}
    assert {r.seq: r.outcome for r in outcomes.collect()} == want


def test_version_parts_of_any_length_compare_as_numbers(spark):
    from pyspark.sql import functions as F
    from wattline.operators.firmware import version_parts
    versions = ["1.x.0-1", "1.2.0-1", "1.10.0-1", "1.10.0-00020260101", "1.99999999999999999999.0", "1.100000000000000000000.0", "2"]
    rows = spark.createDataFrame([(v,) for v in reversed(versions)], "v string").orderBy(version_parts(F.col("v")))
    assert [r.v for r in rows.collect()] == versions
