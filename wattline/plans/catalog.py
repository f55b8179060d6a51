"""Firmware catalogue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.time import ts_lit
from wattline.operators import firmware
from wattline.plans.base import Fleet

# Operator and time used by the catalogue maintenance jobs.
OPERATOR = "ops"
CHANGE_AT = "2026-07-01T00:00:00Z"


def firmware_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, MD5 and SHA-256 of every non-empty uploaded image named *.bin."""
    return firmware.firmware_manifest(Fleet(spark, data_dir).table("firmware_uploads"))


def validate_firmware_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload with its normalized form, or the first check it fails."""
    return firmware.validate_firmware_uploads(Fleet(spark, data_dir).table("firmware_uploads"))


def reject_duplicate_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid uploads new to the catalogue, the first per (type, version)."""
    fleet = Fleet(spark, data_dir)
    validated = firmware.validate_firmware_uploads(fleet.table("firmware_uploads"))
    return firmware.reject_duplicate_firmware(validated, fleet.table("firmware_files"))


def publish_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue rows that the valid, new uploads would add."""
    fleet = Fleet(spark, data_dir)
    rows, _ = firmware.publish_firmware(fleet.table("firmware_uploads"), fleet.table("firmware_files"))
    return rows


def latest_firmware_per_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every device check, the newest released image for its type and hardware major."""
    fleet = Fleet(spark, data_dir)
    return firmware.latest_firmware(fleet.table("firmware_checks"), fleet.table("firmware_files"))


def latest_staging_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every device check, the newest image in status 'testing'."""
    fleet = Fleet(spark, data_dir)
    return firmware.latest_staging_firmware(fleet.table("firmware_checks"), fleet.table("firmware_files"),
                                            "testing")


def firmware_update_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every device check, whether a newer released image than its current version exists."""
    fleet = Fleet(spark, data_dir)
    return firmware.firmware_update_plan(fleet.table("firmware_checks"), fleet.table("firmware_files"))


def list_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active catalogue images per device type, numbered newest upload first."""
    return firmware.list_firmware(Fleet(spark, data_dir).table("firmware_files"))


def search_firmware_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit entries whose details name device type HX-5K, numbered newest first."""
    return firmware.search_firmware_audit(Fleet(spark, data_dir).table("firmware_audit"), device_type="hx-5k")


def delete_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletes every deprecated image; one audit row per removed image."""
    catalog = Fleet(spark, data_dir).table("firmware_files")
    requests = catalog.filter(F.col("status") == "deprecated").select(
        "id", F.lit(OPERATOR).alias("performed_by"), ts_lit(CHANGE_AT).alias("performed_at"))
    _, audit = firmware.delete_firmware(catalog, requests)
    return audit.select("firmware_id", "action", "performed_by", "device_type", "version", "filename")


def set_firmware_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Testing images become deprecated and deprecated ones released."""
    catalog = Fleet(spark, data_dir).table("firmware_files")
    changes = firmware.status_changes(catalog, {"testing": "deprecated", "deprecated": "released"}, CHANGE_AT)
    return firmware.set_firmware_status(catalog, changes).select("id", "status", "deprecated_at")


def firmware_rollout_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per released image, how many devices should run it and how many report that they do."""
    fleet = Fleet(spark, data_dir)
    return firmware.rollout_progress(fleet.table("firmware_checks"), fleet.table("firmware_files"),
                                     fleet.table("firmware_reports"), fleet.devices)
