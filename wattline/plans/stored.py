"""Jobs that change the stored tables of a fleet, each as one commit.

They work on the store that the ingest keeps (:mod:`wattline.streaming.ingest`), which also holds the
device registry and the command log once ``load_registry`` has put them there. A job rewrites only the
partitions in which it changes rows and returns what it reports. Readers see all of a job's tables as
they were before it or all as they are after it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.time import cutoff
from wattline.operators import commands, ownership, retention, state
from wattline.sources.store import Commit, TableStore
from wattline.sources.tables import SCHEMAS, read_table
from wattline.streaming import ingest

DEVICES_SCHEMA = f"{SCHEMAS['devices']}, bucket int"
RPC_LOG_SCHEMA = f"{SCHEMAS['rpc_log']}, created_month date"
ADMITTED_SCHEMA = "seq bigint, outcome string"
# Schema and partition column of each table that names devices.
TABLES = {
    "devices": (DEVICES_SCHEMA, "bucket"),
    "realtime": (ingest.SNAPSHOT_SCHEMA, "bucket"),
    "history_energy": (ingest.HISTORY_SCHEMA, "ts_month"),
    "device_para": (ingest.PARAMS_SCHEMA, "bucket"),
    "rpc_log": (RPC_LOG_SCHEMA, "created_month"),
    "alarms": (ingest.ALARM_STATE_SCHEMA, "bucket"),
    "alarm_history": (ingest.ARCHIVE_SCHEMA, "archive_month"),
}


def table(source: TableStore | Commit, name: str) -> DataFrame:
    return source.read(name, TABLES[name][0])


def _rewrite(commit: Commit, name: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Changes the partitions that ``touched`` rows of the table stand in."""
    schema, column = TABLES[name]
    values = [row[0] for row in touched.select(column).distinct().collect()]
    if values:
        rows = change(commit.read(name, schema, values))
        commit.replace(name, rows, column, values, ("device_id", "ts") if name == "history_energy" else ())


def load_registry(spark: SparkSession, data_dir: str, store_root: str) -> None:
    """Puts the landed device registry and command log in the store, in place of what it holds of them."""
    commit = TableStore(spark, store_root).begin()
    commit.replace("devices", read_table(spark, data_dir, "devices").withColumn("bucket", ingest.bucket_of("id")), "bucket")
    commit.replace("rpc_log", read_table(spark, data_dir, "rpc_log").withColumn("created_month", ingest.month_of("created_at")), "created_month")
    commit.publish()


def register_new_devices(spark: SparkSession, store_root: str) -> int:
    """Appends the devices that reported to the ingest and are not in the registry; returns their number."""
    commit = TableStore(spark, store_root).begin()
    seen = commit.read("first_seen", ingest.FIRST_SEEN_SCHEMA).groupBy("device_id").agg(F.min("first_ord").alias("first_ord"))
    new = state.new_devices(table(commit, "devices").drop("bucket"), seen)
    added = commit.append("devices", new.withColumn("bucket", ingest.bucket_of("id")), "bucket").count()
    commit.publish()
    return added


def log_owner_commands(spark: SparkSession, store_root: str, requests: DataFrame, users: DataFrame) -> dict[str, int]:
    """Appends owners' admitted commands to the command log as pending; returns the requests per outcome.

    A request counts once: those that an earlier run decided are passed over.
    """
    commit = TableStore(spark, store_root).begin()
    new = requests.join(commit.read("admitted", ADMITTED_SCHEMA), "seq", "left_anti")
    admitted = commands.admit_user_commands(new, users, table(commit, "devices"))
    greatest = table(commit, "rpc_log").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    logged = commands.logged_commands(admitted).withColumn("id", F.col("id") + F.lit(greatest))
    commit.append("rpc_log", logged.withColumn("created_month", ingest.month_of("created_at")), "created_month")
    outcomes = commit.append("admitted", admitted.select("seq", "outcome"))
    counts = {r["outcome"]: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    commit.publish()
    return counts


def _change_owners(spark: SparkSession, store_root: str, outcomes: Callable, owners: Callable, changed: str) -> dict[str, int]:
    commit = TableStore(spark, store_root).begin()
    devices = table(commit, "devices")
    found = outcomes(devices).persist()
    touched = devices.join(found.filter(F.col("outcome") == changed), "device_sn", "left_semi")
    _rewrite(commit, "devices", touched, lambda rows: owners(rows).select(*devices.columns))
    counts = Counter({r["outcome"]: r["count"] for r in found.groupBy("outcome").count().collect()})
    found.unpersist()
    commit.publish()
    return dict(counts)


def bind_devices(spark: SparkSession, store_root: str, requests: DataFrame) -> dict[str, int]:
    """Gives unowned devices to their first claimants; returns the requests per outcome."""
    return _change_owners(spark, store_root, lambda devices: ownership.bind_devices(devices, requests),
                          lambda devices: ownership.bound_owners(devices, requests), "bound")


def unbind_devices(spark: SparkSession, store_root: str, requests: DataFrame) -> dict[str, int]:
    """Clears the owner of devices that their owners release; returns the requests per outcome."""
    return _change_owners(spark, store_root, lambda devices: ownership.unbind_devices(devices, requests),
                          lambda devices: ownership.released_owners(devices, requests), "unbound")


def delete_devices(spark: SparkSession, store_root: str, doomed: DataFrame) -> dict[str, tuple[int, int]]:
    """Deletes devices (``id``) with their readings, energy, parameters and commands.

    Their open alarms stay without a device, and archived episodes stay as they are. Returns the rows
    deleted and the rows that lost their device, per table.
    """
    commit = TableStore(spark, store_root).begin()
    doomed = doomed.select("id").distinct().persist()
    tables = {name: table(commit, name) for name in TABLES}
    report, after = retention.cascade_delete(
        tables["devices"], doomed, cascade={n: tables[n] for n in ("realtime", "history_energy", "device_para", "rpc_log")},
        set_null={"alarms": tables["alarms"]}, untouched={"alarm_history": tables["alarm_history"]})
    counts = {r.table_name: (r.deleted, r.nulled) for r in report.collect()}
    for name in [n for n, changed in counts.items() if any(changed)]:
        key = "id" if name == "devices" else "device_id"
        touched = tables[name].join(doomed.withColumnRenamed("id", key), key, "left_semi")
        column = TABLES[name][1]
        values = [row[0] for row in touched.select(column).distinct().collect()]
        commit.replace(name, after[name].filter(F.col(column).isin(values)), column, values)
    doomed.unpersist()
    commit.publish()
    return counts


def _expire(spark: SparkSession, store_root: str, name: str, column: str, as_of, days: int) -> int:
    """Drops the months before the cutoff unread, and rewrites the month that it falls in."""
    tables = TableStore(spark, store_root)
    commit, (schema, month) = tables.begin(), TABLES[name]
    edge = cutoff(as_of, days).strftime("%Y-%m-01")
    gone = [value for value in tables.partitions(name) if value < edge]
    before = commit.read(name, schema, [*gone, edge]).count()
    commit.drop(name, month, gone)
    commit.replace(name, retention.keep_since(commit.read(name, schema, [edge]), column, as_of, days), month, [edge])
    left = commit.read(name, schema, [edge]).count()
    commit.publish()
    return before - left


def expire_alarm_history(spark: SparkSession, store_root: str, as_of, days: int = 90) -> int:
    """Deletes archived episodes past retention and returns their number."""
    return _expire(spark, store_root, "alarm_history", "archived_at", as_of, days)


def expire_rpc_log(spark: SparkSession, store_root: str, as_of, days: int = 30) -> int:
    """Deletes commands past retention and returns their number."""
    return _expire(spark, store_root, "rpc_log", "created_at", as_of, days)
