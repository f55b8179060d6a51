"""Energy jobs: rollups by period, owner views and fleet balances.

The run parameters of each named job are constants here; the operators in
:mod:`wattline.operators.energy` take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import energy
from wattline.operators.ingest import distinct_messages
from wattline.plans.base import Fleet


def energy_rollup_month_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums per device for the calendar month of 15 March 2026 (the flagship)."""
    fleet = Fleet(spark, data_dir)
    return energy.energy_rollup(fleet.history, fleet.devices, "month", as_of="2026-03-15T12:00:00Z")


def energy_rollup_day_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sums per device for 10 February 2026."""
    fleet = Fleet(spark, data_dir)
    return energy.energy_rollup(fleet.history, fleet.devices, date="2026-02-10")


def energy_rollup_week_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums per device for the Monday-to-Monday week of Sunday 17 May 2026."""
    fleet = Fleet(spark, data_dir)
    return energy.energy_rollup(fleet.history, fleet.devices, "week", as_of="2026-05-17T10:00:00Z")


def energy_rollup_quarter_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums per device for the second quarter of 2026."""
    fleet = Fleet(spark, data_dir)
    return energy.energy_rollup(fleet.history, fleet.devices, "quarter", as_of="2026-05-20T00:00:00Z")


def energy_rollup_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums per device for 2026."""
    fleet = Fleet(spark, data_dir)
    return energy.energy_rollup(fleet.history, fleet.devices, "year", as_of="2026-06-30T23:00:00Z")


def owner_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """March 2026 daily rows of every owner's current devices, numbered per owner."""
    fleet = Fleet(spark, data_dir)
    return energy.owner_energy_rollup(fleet.history, fleet.devices, "month",
                                      as_of="2026-03-15T12:00:00Z")


def energy_bucket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (device, day) pairs of March 2026: the total behind the paged rollup."""
    return energy.energy_bucket_count(Fleet(spark, data_dir).history, "month",
                                      as_of="2026-03-15T12:00:00Z")


def fleet_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet energy balance per UTC day over the whole history, with reporting devices."""
    return energy.fleet_daily_energy(Fleet(spark, data_dir).history)


def energy_by_model_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter sums per device model and month."""
    fleet = Fleet(spark, data_dir)
    return energy.energy_by_model_month(fleet.history, fleet.devices)


def energy_corrections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and month: messages, keys, corrected keys and late rows."""
    return energy.energy_corrections_report(distinct_messages(Fleet(spark, data_dir).history_rows))
