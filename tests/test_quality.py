"""Declared row rules split tables into valid and rejected rows."""

from __future__ import annotations

from conftest import utc
from wattline.operators.quality import validate_rows


def test_history_rules(spark):
    rows = spark.createDataFrame(
        [(1, utc(2026, 1, 1), 5, 5, 5, -5, 5), (2, utc(2026, 1, 1), -1, 5, 5, 5, 5), (None, None, 1, 1, 1, 1, 1)],
        "device_id bigint, ts timestamp, charge_wh_total bigint, discharge_wh_total bigint, pv_wh_total bigint, "
        "grid_wh_total bigint, load_wh_total bigint")
    valid, rejected = validate_rows(rows, "history_energy")
    assert [r.device_id for r in valid.collect()] == [1]
    got = {r.device_id: r.reasons for r in rejected.collect()}
    assert got == {2: ["charge_wh_total_negative"], None: ["key_null"]}


def test_firmware_rules(spark):
    rows = spark.createDataFrame(
        [("released", "1.0.0-20250101", "V1.0", None), ("deprecated", "1.0", "v1", None)],
        "status string, version string, min_hardware_version string, deprecated_at timestamp")
    valid, rejected = validate_rows(rows, "firmware_files")
    assert valid.count() == 1
    assert rejected.first().reasons == ["version_format", "hardware_format", "deprecated_time"]
