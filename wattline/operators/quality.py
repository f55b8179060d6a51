"""Row validation for stored tables: NOT NULL, range and domain rules.

Every rule is a column expression that is true when the row breaks it. The
names of the broken rules are collected per row with ``array_compact``, so one
projection splits a table into valid rows and rejected rows with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.operators.firmware import FIRMWARE_STATUSES, HW_VERSION_PATTERN, VERSION_PATTERN
from wattline.operators.ingest import ENERGY_MEASURES


def _broken_rules() -> dict[str, dict[str, Column]]:
    """The declared rules per table; each expression is true for a broken row."""
    col = F.col
    return {
        "realtime": {
            "device_id_null": col("device_id").isNull(),
            "soc_range": ~col("soc").between(0, 100),
            "soh_range": ~col("soh").between(0, 100),
        },
        "history_energy": {
            "key_null": col("device_id").isNull() | col("ts").isNull(),
            **{f"{m}_negative": col(m) < 0 for m in ENERGY_MEASURES if m != "grid_wh_total"},
        },
        "alarms": {
            "status_domain": ~col("status").isin("active", "cleared"),
            "level_null": col("level").isNull(),
        },
        "firmware_files": {
            "status_domain": ~col("status").isin(*FIRMWARE_STATUSES),
            "version_format": ~col("version").rlike(VERSION_PATTERN),
            "hardware_format": col("min_hardware_version").isNotNull()
            & ~col("min_hardware_version").rlike(HW_VERSION_PATTERN),
            "deprecated_time": (col("status") == "deprecated") & col("deprecated_at").isNull(),
        },
    }


def validate_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reasons``) for one of the declared tables."""
    rules = _broken_rules()[table]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(name))
                                        for name, broken in rules.items()]))
    checked = df.withColumn("reasons", reasons)
    return (checked.filter(F.size("reasons") == 0).drop("reasons"),
            checked.filter(F.size("reasons") > 0))


# ---------------------------------------------------------------- stored tables

STORED_TABLES = ("firmware_files", "devices", "users", "rpc_log")
DEVICE_STATUSES = ("active", "inactive", "installing", "fault", "retired")


def _stored_rules(table: str) -> tuple[dict[str, Column], dict[str, list[str]]]:
    """A stored table's rules (true for a broken row) and the columns that must be unique together."""
    col = F.col
    if table == "firmware_files":
        return {
            "device_type": col("device_type") == "",
            "uploaded_by": col("uploaded_by") == "",
            "version": ~col("version").rlike(VERSION_PATTERN),
            "filename": ~F.lower("filename").endswith(".bin"),
            "file_size": col("file_size") <= 0,
            "md5": ~col("md5").rlike(r"^[0-9a-f]{32}\z"),
            "sha256": ~col("sha256").rlike(r"^[0-9a-f]{64}\z"),
            "status": ~col("status").isin(*FIRMWARE_STATUSES),
            "deprecated_at": (col("status") == "deprecated") & col("deprecated_at").isNull(),
        }, {"unique": ["device_type", "version"]}
    if table == "devices":
        return {"status": ~col("status").isin(*DEVICE_STATUSES)}, {"device_sn": ["device_sn"]}
    if table == "users":
        return {}, {"username": ["username"], "email": ["email"]}
    if table == "rpc_log":
        return {name: F.length(name) > 64 for name in ("operator", "request_id")}, {}
    raise ValueError(f"no rules for table {table!r}")


def with_broken_rules(df: DataFrame, table: str) -> DataFrame:
    """Adds ``broken``, the names of the rules that each row of a stored table breaks.

    Every row of a repeated value breaks its rule; nulls never repeat. Only the values that
    repeat are joined back, so a value that fills much of the table costs one row.
    """
    rules, unique = _stored_rules(table)
    columns = df.columns
    for rule, keys in unique.items():
        repeated = (df.select(*keys).dropna().groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                    .filter("_n > 1").select(*keys, F.lit(True).alias(f"_{rule}")))
        df = df.join(repeated, keys, "left")
        rules[rule] = F.col(f"_{rule}")
    names = [F.when(F.coalesce(broken, F.lit(False)), F.lit(name)) for name, broken in rules.items()]
    return df.select(*columns, F.array_compact(F.array(*names)).alias("broken"))


def rule_report(df: DataFrame, table: str) -> DataFrame:
    """Per rule of a stored table, the rows checked and the rows that break it."""
    rules, unique = _stored_rules(table)
    names = [*rules, *unique]
    counts = with_broken_rules(df, table).agg(
        F.count(F.lit(1)).alias("checked"), *[F.count_if(F.array_contains("broken", n)).alias(f"_{n}") for n in names])
    per_rule = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_{n}").alias("broken")) for n in names]))
    return counts.select("checked", per_rule.alias("_r")).select(
        F.lit(table).alias("table_name"), "_r.rule", "checked", "_r.broken")
