"""Retention, purges, cascading deletes and referential checks.

Every delete returns the surviving rows; the deleted count is the difference
in row counts and is reported by the caller. Deletes by serial resolve the
serials to device ids first and then remove rows with a ``left_anti`` join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import cutoff, ts_lit


def keep_since(df: DataFrame, column: str, as_of: str | dt.datetime, days: int) -> DataFrame:
    """Rows whose ``column`` is at or after ``as_of - days``; a row at the cutoff stays."""
    return df.filter(F.col(column) >= ts_lit(cutoff(as_of, days)))


def expire_alarm_history(archive: DataFrame, as_of, days: int = 90) -> DataFrame:
    return keep_since(archive, "archived_at", as_of, days)


def expire_rpc_log(rpc_log: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Drops commands created before the cutoff, pending ones included."""
    return keep_since(rpc_log, "created_at", as_of, days)


def expire_codes(codes: DataFrame, as_of) -> DataFrame:
    """Drops codes that expired before ``as_of`` or were used."""
    return codes.filter((F.col("expires_at") >= ts_lit(as_of)) & ~F.coalesce(F.col("used"), F.lit(False)))


def devices_of_serials(devices: DataFrame, serials: DataFrame) -> DataFrame:
    return devices.join(serials.select("device_sn").distinct(), "device_sn", "left_semi") \
        .select(F.col("id").alias("device_id"))


def purge_by_serial(rows: DataFrame, devices: DataFrame, serials: DataFrame) -> DataFrame:
    """Rows whose device is not one of the listed serials."""
    return rows.join(devices_of_serials(devices, serials), "device_id", "left_anti")


def purge_all_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """How many rows each table held before being emptied, one row per table."""
    counts = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("deleted")).select(F.lit(name).alias("table_name"), "deleted")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def emptied(df: DataFrame) -> DataFrame:
    """The table with every row removed and its schema kept."""
    return df.limit(0)


def cascade_delete(devices: DataFrame, doomed: DataFrame, cascade: dict[str, DataFrame],
                   set_null: dict[str, DataFrame], untouched: dict[str, DataFrame]) -> tuple[DataFrame, dict]:
    """Deletes ``doomed`` device ids and applies the dependent rules.

    ``cascade`` tables lose their rows of those devices; ``set_null`` tables
    keep their rows with ``device_id`` set to null; ``untouched`` tables are
    left alone. Returns the per-table report (table_name, deleted, nulled) and
    the tables after the delete.
    """
    ids = doomed.select(F.col("id").alias("device_id")).distinct()
    after: dict[str, DataFrame] = {"devices": devices.join(ids.withColumnRenamed("device_id", "id"), "id",
                                                           "left_anti")}
    reports = [devices.join(ids.withColumnRenamed("device_id", "id"), "id", "left_semi")
               .agg(F.count(F.lit(1)).alias("deleted"))
               .select(F.lit("devices").alias("table_name"), "deleted", F.lit(0).cast("bigint").alias("nulled"))]
    for name, df in cascade.items():
        after[name] = df.join(ids, "device_id", "left_anti")
        reports.append(df.join(ids, "device_id", "left_semi").agg(F.count(F.lit(1)).alias("deleted"))
                       .select(F.lit(name).alias("table_name"), "deleted",
                               F.lit(0).cast("bigint").alias("nulled")))
    for name, df in set_null.items():
        hit = ids.withColumn("_hit", F.lit(True))
        marked = df.join(hit, "device_id", "left")
        after[name] = marked.withColumn("device_id", F.when(F.col("_hit").isNull(), F.col("device_id"))) \
            .drop("_hit").select(df.columns)
        reports.append(marked.agg(F.count_if(F.col("_hit").isNotNull()).alias("nulled"))
                       .select(F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("deleted"),
                               "nulled"))
    for name, df in untouched.items():
        after[name] = df
        reports.append(df.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), F.lit(0).cast("bigint").alias("deleted"),
            F.lit(0).cast("bigint").alias("nulled")))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report, after


def find_orphans(child: DataFrame, parent: DataFrame, child_table: str, column: str,
                 child_key: str = "id", parent_key: str = "id") -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    refs = child.filter(F.col(column).isNotNull())
    missing = refs.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.col(child_key).alias("child_id"),
                          F.lit(column).alias("column"), F.col(column).cast("bigint").alias("value"))

