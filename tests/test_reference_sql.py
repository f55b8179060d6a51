"""Jobs against their reference SQL, run by DuckDB over the same files."""

from __future__ import annotations

import os

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from wattline.plans import accounts as account_jobs
from wattline.plans import catalog as catalog_jobs
from wattline.plans import commands as command_jobs
from wattline.plans import energy as energy_jobs
from wattline.plans import fleet as fleet_jobs
from wattline.plans import ingest as ingest_jobs
from wattline.plans.energy_sql import REFERENCE_SQL as ENERGY_SQL
from wattline.plans.tables_sql import REFERENCE_SQL as TABLES_SQL

REFERENCE_SQL = {**ENERGY_SQL, **TABLES_SQL}
TABLES = ("messages", "devices", "users", "rpc_log", "email_codes", "signup_attempts", "firmware_files",
          "firmware_audit", "firmware_uploads", "firmware_checks", "ownership_requests", "command_requests")

JOBS = {
    "ingest_energy_history": ingest_jobs.ingest_energy_history,
    "energy_rollup_month_daily": energy_jobs.energy_rollup_month_daily,
    "energy_rollup_day_hourly": energy_jobs.energy_rollup_day_hourly,
    "energy_rollup_week_daily": energy_jobs.energy_rollup_week_daily,
    "energy_rollup_quarter_monthly": energy_jobs.energy_rollup_quarter_monthly,
    "energy_rollup_year_monthly": energy_jobs.energy_rollup_year_monthly,
    "energy_bucket_count": energy_jobs.energy_bucket_count,
    "fleet_daily_energy": energy_jobs.fleet_daily_energy,
    "energy_by_model_month": energy_jobs.energy_by_model_month,
    "owner_devices": fleet_jobs.owner_devices,
    "expire_codes": account_jobs.expire_codes,
    "expire_rpc_log": command_jobs.expire_rpc_log,
    "purge_rpc_log": command_jobs.purge_rpc_log,
    "orphan_rows": fleet_jobs.orphan_rows,
    "resolve_accounts": account_jobs.resolve_accounts,
    "validate_firmware_uploads": catalog_jobs.validate_firmware_uploads,
    "firmware_manifest": catalog_jobs.firmware_manifest,
    "reject_duplicate_firmware": catalog_jobs.reject_duplicate_firmware,
    "latest_firmware_per_check": catalog_jobs.latest_firmware_per_check,
    "latest_staging_firmware": catalog_jobs.latest_staging_firmware,
    "firmware_update_plan": catalog_jobs.firmware_update_plan,
    "list_firmware": catalog_jobs.list_firmware,
    "search_firmware_audit": catalog_jobs.search_firmware_audit,
    "delete_firmware": catalog_jobs.delete_firmware,
    "set_firmware_status": catalog_jobs.set_firmware_status,
    "bind_devices": account_jobs.bind_devices,
    "unbind_devices": account_jobs.unbind_devices,
}


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(sql).df()


def _value(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, (dt.date, pd.Timestamp, np.datetime64)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def normalized(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in row) for row in df.astype(object).values.tolist()]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = JOBS[name](spark, path).toPandas()
    want = duck(path, REFERENCE_SQL[name])
    assert list(got.columns) == list(want.columns)
    assert normalized(got) == normalized(want)
