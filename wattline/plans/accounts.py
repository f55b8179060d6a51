"""Account and ownership jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import accounts, ownership
from wattline.operators.retention import expire_codes as drop_expired_codes
from wattline.plans.base import Fleet


def audit_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every registration attempt, in order, against the newest sign-up code and existing accounts."""
    fleet = Fleet(spark, data_dir)
    return accounts.audit_signups(fleet.table("signup_attempts"), fleet.table("email_codes"),
                                  fleet.table("users"))


def resolve_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts matching the emails and usernames seen in sign-up attempts."""
    fleet = Fleet(spark, data_dir)
    attempts = fleet.table("signup_attempts")
    identifiers = (attempts.select(F.col("email").alias("identifier"))
                   .unionByName(attempts.select(F.col("username").alias("identifier"))))
    return accounts.resolve_accounts(identifiers, fleet.table("users"))


def expire_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes surviving at 2026-03-01: neither expired before then nor used."""
    kept = drop_expired_codes(Fleet(spark, data_dir).table("email_codes"), "2026-03-01T00:00:00Z")
    return kept.select("id", "email", "expires_at")


def bind_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every bind request: an unowned device goes to its first claimant."""
    fleet = Fleet(spark, data_dir)
    return ownership.bind_devices(fleet.devices, fleet.table("ownership_requests"))


def unbind_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every unbind request: only the owner may release a device."""
    fleet = Fleet(spark, data_dir)
    return ownership.unbind_devices(fleet.devices, fleet.table("ownership_requests"))


def apply_ownership_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final owner and number of owner changes per device after all bind and unbind requests."""
    fleet = Fleet(spark, data_dir)
    final, _ = ownership.apply_ownership_requests(fleet.devices, fleet.table("ownership_requests"))
    return final


def bind_history_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ownership change per device, with the request that caused it."""
    fleet = Fleet(spark, data_dir)
    return ownership.bind_history(fleet.devices, fleet.table("ownership_requests"))
