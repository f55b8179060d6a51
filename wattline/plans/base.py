"""Shared derived tables of one data folder.

A :class:`Fleet` reads the landed tables of a folder and derives, lazily and
once per object, the tables most jobs start from: routed messages, the
normalized kinds, the known-device facts, the registry after registration and
the merged state tables. Nothing is computed until a job asks for it. Three
inputs that several parts of a job read are materialized when first used (the
per-device realtime summary, the first reports of devices outside the registry
and, in the alarm operator, the alarm events); everything else stays one lazy
plan that Catalyst prunes per job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import alarms as alarm_ops
from wattline.operators import commands as command_ops
from wattline.operators import ingest
from wattline.operators import state
from wattline.session import checkpoint_dir, prepare_session, saved
from wattline.sources.store import TableStore
from wattline.sources.tables import read_messages, read_table, table_path
from wattline.streaming import ingest as stored


class Fleet:
    """Lazily derived tables over the landed tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -------------------------------------------------------------- messages
    @cached_property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, table_path(self.data_dir, "messages"))

    @cached_property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @cached_property
    def routed(self) -> DataFrame:
        return ingest.route_messages(self.messages)

    def routed_kind(self, kind: str) -> DataFrame:
        """Accepted messages of one kind; other kinds are never parsed."""
        return ingest.route_messages(self.messages, (kind,))

    @cached_property
    def realtime(self) -> DataFrame:
        """Valid realtime readings (replays not removed)."""
        return ingest.normalize_realtime(self.routed_kind("realtime"))

    @cached_property
    def history_rows(self) -> DataFrame:
        """Valid history rows (replays not removed)."""
        return ingest.normalize_history(self.routed_kind("history"))

    @cached_property
    def alarm_events(self) -> DataFrame:
        return ingest.normalize_alarm_events(self.routed_kind("alarm"))

    @cached_property
    def param_docs(self) -> DataFrame:
        return ingest.normalize_params(self.routed_kind("para"))

    @cached_property
    def acks(self) -> DataFrame:
        return ingest.normalize_rpc_acks(self.routed_kind("rpc_ack"))

    # -------------------------------------------------------------- devices
    @cached_property
    def realtime_summary(self) -> DataFrame:
        """Per-device latest realtime arrival, materialized once: several parts of a
        job may read it, and the aggregate is small beside the traffic it comes from."""
        checkpoint_dir(self.spark)
        return state.summarize_realtime(self.realtime).checkpoint(eager=True)

    @cached_property
    def history_summary(self) -> DataFrame:
        return state.summarize_history(self.history_rows)

    @cached_property
    def first_reports(self) -> DataFrame:
        """First valid report of each device not in the registry; the others are known without one."""
        return saved(ingest.new_device_reports(self.messages, self.devices))

    @cached_property
    def known(self) -> DataFrame:
        return ingest.known_devices(self.devices, self.first_reports)

    @cached_property
    def registered(self) -> DataFrame:
        return state.register_devices(self.devices, self.first_reports)

    # -------------------------------------------------------------- state
    @cached_property
    def snapshot(self) -> DataFrame:
        """Latest reading per device (with the internal ``seq``); the same as
        merging every reading into an empty table."""
        return state.snapshot_from_summary(self.realtime_summary)

    @cached_property
    def history(self) -> DataFrame:
        """One energy row per (device_id, ts), last arrival wins; the same as
        merging every row into an empty table."""
        return state.history_from_summary(self.history_summary)

    @cached_property
    def params(self) -> DataFrame:
        return state.merge_params(None, ingest.known_events(self.param_docs, self.known))

    @cached_property
    def alarm_outcome(self) -> alarm_ops.AlarmState:
        events = ingest.known_events(self.alarm_events, self.known)
        return alarm_ops.advance_alarms(None, events)

    @cached_property
    def open_alarms(self) -> DataFrame:
        return alarm_ops.public_open(self.alarm_outcome.open)

    @cached_property
    def archive(self) -> DataFrame:
        return alarm_ops.public_archive(self.alarm_outcome.archived)

    @cached_property
    def rpc_log(self) -> DataFrame:
        return self.table("rpc_log")

    @cached_property
    def settled(self) -> DataFrame:
        return command_ops.reconcile_rpc(self.rpc_log, self.acks, self.devices)


class StoredFleet(Fleet):
    """The same derived tables, read from a store the ingest jobs wrote.

    ``store_root`` holds the tables of :mod:`wattline.streaming.ingest` (kept by
    the stream, or written once by ``run_batch_ingest``). Jobs over a
    ``StoredFleet`` read those tables, partitioned by month or device bucket,
    instead of parsing raw messages; registry, accounts and catalogue tables
    still come from ``data_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_root: str):
        super().__init__(spark, data_dir)
        self.store_root = store_root
        self.tables = TableStore(spark, store_root)

    @cached_property
    def first_reports(self) -> DataFrame:
        return stored.first_seen_table(self.spark, self.store_root)

    @cached_property
    def snapshot(self) -> DataFrame:
        return self.tables.read("realtime", stored.SNAPSHOT_SCHEMA).drop("bucket")

    @cached_property
    def history(self) -> DataFrame:
        return self.tables.read("history_energy", stored.HISTORY_SCHEMA)

    @cached_property
    def params(self) -> DataFrame:
        return self.tables.read("device_para", stored.PARAMS_SCHEMA).drop("bucket")

    @cached_property
    def alarm_outcome(self) -> alarm_ops.AlarmState:
        return alarm_ops.AlarmState(self.tables.read("alarms", stored.ALARM_STATE_SCHEMA),
                                    self.tables.read("alarm_history", stored.ARCHIVE_SCHEMA))

    @cached_property
    def settled(self) -> DataFrame:
        return stored.rpc_log_table(self.spark, self.store_root, self.rpc_log)
