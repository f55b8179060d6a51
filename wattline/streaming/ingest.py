"""Structured Streaming ingest: landed envelopes to the fleet tables.

One query reads the envelope folder in micro-batches and, in ``foreachBatch``,
applies every kind in a fixed order: devices first seen in valid realtime or
history traffic are registered before anything else, so a new device's alarm
or parameter message in the same batch is not an orphan. Then the merges run
with the same operators as the batch jobs:

* realtime snapshot and parameters rewrite only the hash buckets the batch touches;
* replies that settle commands are stored per batch and joined to the command log
  when it is read, so commands logged while the stream runs are settled too;
* energy history rewrites only the months the batch touches; a late row with
  an old ``ts`` rewrites its old month, and no watermark ever drops it;
* alarm events are kept, so one that lands after events which it preceded reopens the
  episodes that it changes: the result doesn't depend on where the batches were cut.

Each batch is one commit of the store. A batch cut short has changed nothing and is applied
again; one applied already finds its messages among those applied and changes nothing.

A message counts once, also when a later batch brings a copy of it. Messages of unknown
devices wait: when a later batch shows that their device had reported before them, they
leave the quarantine and are applied with that batch.

Stream and batch give the same tables: a batch job is one micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.operators import alarms as alarm_ops
from wattline.operators import commands as command_ops
from wattline.operators import ingest, state
from wattline.sources.store import Commit, TableStore
from wattline.sources.tables import read_message_stream

BUCKETS = 64
# Applied seqs are stored as ranges that end where a chunk of this many does. Messages meet the
# ranges of their chunk, so chunks are short: few messages in one task, and few ranges for each.
SEQ_CHUNK = 1 << 10

SNAPSHOT_SCHEMA = (
    "device_id bigint, updated_at timestamp, seq bigint, "
    + ", ".join(f"{n} {ingest.SPARK_INT[b]}" for n, b in ingest.REALTIME_MEASURES) + ", bucket int")
HISTORY_SCHEMA = (
    "device_id bigint, ts timestamp, " + ", ".join(f"{m} bigint" for m in ingest.ENERGY_MEASURES)
    + ", received_at timestamp, seq bigint, ts_month date")
PARAMS_SCHEMA = (
    "device_id bigint, para string, updated_at timestamp, received_at timestamp, seq bigint, bucket int")
FIRST_SEEN_SCHEMA = (
    "device_id bigint, first_ord struct<received_at: timestamp, seq: bigint>")
ALARM_STATE_SCHEMA = (
    "alarm_id bigint, device_id bigint, alarm_type string, code int, level string, extra string, "
    "status string, first_triggered_at timestamp, last_triggered_at timestamp, repeat_count int, "
    "remark string, cleared_at timestamp, cleared_by string, ack boolean, ack_by string, "
    "ack_time timestamp, first_received_at timestamp, last_received_at timestamp, last_seq bigint, bucket int")
ARCHIVE_SCHEMA = (
    "alarm_id bigint, device_id bigint, alarm_type string, code int, level string, extra string, "
    "status string, first_triggered_at timestamp, last_triggered_at timestamp, repeat_count int, "
    "remark string, cleared_at timestamp, cleared_by string, ack boolean, ack_by string, "
    "ack_time timestamp, archived_at timestamp, duration_secs bigint, cleared_seq bigint, archive_month date")
ALARM_EVENTS_SCHEMA = (
    "device_id bigint, alarm_type string, code int, seq bigint, received_at timestamp, trigger_at timestamp, "
    "is_clear boolean, level string, extra string, remark string, cleared_at timestamp, cleared_by string, "
    "ack boolean, ack_by string, ack_time timestamp, event_month date")
APPLIED_SCHEMA = "chunk bigint, first bigint, last bigint"
QUARANTINE_SCHEMA = ("seq bigint, topic string, received_at timestamp, reason string")
REPLIES_SCHEMA = (
    "id bigint, _ack struct<ack_at: timestamp, ack_seq: bigint, ack_status: string, ack_message: string>")
WAITING_SCHEMA = "seq bigint, topic string, payload string, received_at timestamp"


def bucket_of(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def month_of(col: str) -> F.Column:
    return F.trunc(F.to_date(col), "month")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of seqs (``chunk``, ``first``, ``last``), with those that touch or repeat joined to one."""
    in_order = Window.partitionBy("chunk").orderBy("first")
    opens = F.coalesce(F.col("first") > F.lag("last").over(in_order) + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
            .groupBy("chunk", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def _values(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column: at most the number of buckets or months."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _first_orders(seen: DataFrame) -> DataFrame:
    return seen.groupBy("device_id").agg(F.min("first_ord").alias("first_ord"))


def _first_acks(replies: DataFrame) -> DataFrame:
    return replies.groupBy("id").agg(F.min("_ack").alias("_ack"))


class IngestBatch:
    """Applies micro-batches of envelopes to the store, each as one commit.

    ``rpc_log`` may be a function that reads the command log, which is then read anew for
    every batch.
    """

    def __init__(self, spark: SparkSession, store_root: str, devices: DataFrame,
                 rpc_log: DataFrame | Callable[[], DataFrame] | None):
        self.spark = spark
        self.tables = TableStore(spark, store_root)
        self.devices = devices
        self.rpc_log = rpc_log

    # ------------------------------------------------------------ helpers
    @staticmethod
    def _merge(commit: Commit, table: str, schema: str, changes: DataFrame, merge, partition_by: str,
               cluster_by: tuple[str, ...] = ()) -> None:
        """Merges ``changes`` into the partitions they touch and rewrites only those."""
        touched = _values(changes, partition_by)
        if touched:
            merged = merge(commit.read(table, schema, touched), changes)
            commit.replace(table, merged, partition_by, touched, cluster_by)

    def _not_applied(self, commit: Commit, batch: DataFrame) -> DataFrame:
        """The batch, which has its ``chunk`` of seqs, without copies of messages that earlier batches applied."""
        least, most = batch.agg(F.min("chunk"), F.max("chunk")).first()
        # Stored ranges may span several chunks, if chunks were longer when they were written.
        chunks = F.explode(F.sequence(F.floor(F.col("first") / SEQ_CHUNK), F.floor(F.col("last") / SEQ_CHUNK)))
        applied = (commit.read("applied", APPLIED_SCHEMA).withColumn("chunk", chunks)
                   .filter(F.col("chunk").between(F.lit(least), F.lit(most))))
        is_copy = (batch["chunk"] == applied["chunk"]) & batch["seq"].between(applied["first"], applied["last"])
        # Looking for copies reads the seqs alone. Few batches have any, and the others need no join of whole messages.
        has_copies = not batch.join(applied, is_copy, "left_semi").select("seq").isEmpty()
        new = batch.join(applied, is_copy, "left_anti").persist() if has_copies else batch
        seqs = new.filter("seq is not null").select("chunk", F.col("seq").alias("first"), F.col("seq").alias("last"))
        commit.append("applied", joined_ranges(seqs), join=joined_ranges)
        return new

    def _released(self, waiting: DataFrame, known: DataFrame, known_before: DataFrame) -> DataFrame:
        """Waiting messages whose device only this batch shows to have reported before them."""
        rows = ingest.known_events(ingest.classify_topics(waiting), known)
        return ingest.with_known(rows, known_before).filter("not known").select("seq", "topic", "payload", "received_at")

    def _advance_alarms(self, commit: Commit, events: DataFrame) -> None:
        """Advances the alarms of the devices in this batch, and those that late events reopen."""
        events = ingest.distinct_messages(events).select(*StructType.fromDDL(ALARM_EVENTS_SCHEMA).fieldNames()[:-1]).persist()
        least = events.agg(F.min("received_at")).first()[0]
        if least is not None:
            earlier = commit.read("alarm_events", ALARM_EVENTS_SCHEMA)
            archive = commit.read("alarm_history", ARCHIVE_SCHEMA)
            # Only events after this batch's first one can make any of it late.
            newer = earlier.filter(F.col("received_at") >= F.lit(least))
            buckets = [row[0] for row in events.select(bucket_of("device_id")).distinct().collect()]
            state = commit.read("alarms", ALARM_STATE_SCHEMA, buckets)
            # Alarms whose device was deleted stay as they are.
            orphans, state = state.filter("device_id is null"), state.filter("device_id is not null")
            applied = events
            if not alarm_ops.late_keys(newer, events).isEmpty():
                reopened = alarm_ops.reopen_late(archive, earlier.drop("event_month"), events)
                state = state.join(reopened.keys, alarm_ops.KEY, "left_anti")
                applied = events.unionByName(reopened.events)
                retracted = reopened.retracted.withColumn("archive_month", month_of("archived_at")).persist()
                months = _values(retracted, "archive_month")
                if months:
                    kept = commit.read("alarm_history", ARCHIVE_SCHEMA, months).join(retracted, "alarm_id", "left_anti")
                    commit.replace("alarm_history", kept, "archive_month", months, ("archived_at",))
                retracted.unpersist()
            outcome = alarm_ops.advance_alarms(state.drop("bucket"), applied, both_read=True)
            commit.append("alarm_history", outcome.archived.withColumn("archive_month", month_of("archived_at")), "archive_month", ("archived_at",))
            commit.replace("alarms", outcome.open.withColumn("bucket", bucket_of("device_id")).unionByName(orphans), "bucket", buckets)
            commit.append("alarm_events", events.withColumn("event_month", month_of("received_at")), "event_month", ("received_at",))
        events.unpersist()

    # ------------------------------------------------------------ one batch
    def apply(self, envelopes: DataFrame) -> None:
        commit = self.tables.begin()
        # The batch's files can be read again at any time; caching only saves reading them,
        # always with all columns, at every step, and parsing each payload once per table.
        batch = envelopes.withColumn("chunk", F.floor(F.col("seq") / SEQ_CHUNK)).persist()
        new = self._not_applied(commit, batch)
        envelopes = new.drop("chunk")
        checked = {kind: ingest.checked_messages(envelopes, kind).persist() for kind in ingest.KINDS}
        readings, history_rows = (ingest.accepted(checked[kind], kind) for kind in ("realtime", "history"))

        # 1. Devices: first valid report per device, registered before anything else.
        # Each batch stores its own first arrivals; the earliest over all batches
        # counts, even when arrival times run slightly behind batch order.
        known_before = ingest.known_devices(self.devices, _first_orders(commit.read("first_seen", FIRST_SEEN_SCHEMA)))
        commit.append("first_seen", ingest.first_valid_reports(readings, history_rows), join=_first_orders)
        known = ingest.known_devices(self.devices, _first_orders(commit.read("first_seen", FIRST_SEEN_SCHEMA)))

        # 2. Quarantine of this batch's rejected messages; those of unknown devices also wait.
        released = self._released(commit.read("waiting", WAITING_SCHEMA), known, known_before)
        rejected = commit.append("quarantine", ingest.quarantine(envelopes, known, checked).select(*StructType.fromDDL(QUARANTINE_SCHEMA).fieldNames()))
        unknown = rejected.filter("reason = 'unknown_device'").select("seq")
        commit.append("waiting", ingest.distinct_messages(envelopes.join(unknown, "seq", "left_semi")).select("seq", "topic", "payload", "received_at"))
        events_of = {kind: ingest.known_events(ingest.accepted(checked[kind], kind).unionByName(
            ingest.accepted(ingest.checked_messages(released, kind), kind)), known) for kind in ("alarm", "para")}

        # 3. Latest readings and parameters, by device bucket.
        latest = readings.select("device_id", "received_at", "seq", *[n for n, _ in ingest.REALTIME_MEASURES])
        for table, schema, changes, merge in (("realtime", SNAPSHOT_SCHEMA, latest, state.merge_realtime),
                                              ("device_para", PARAMS_SCHEMA, events_of["para"], state.merge_params)):
            self._merge(commit, table, schema, changes.withColumn("bucket", bucket_of("device_id")),
                        lambda old, new, merge=merge: merge(old.drop("bucket"), new.drop("bucket")).withColumn("bucket", bucket_of("device_id")), "bucket")

        # 4. Energy history, by month, with each device's rows side by side.
        self._merge(commit, "history_energy", HISTORY_SCHEMA, history_rows.withColumn("ts_month", month_of("ts")),
                    state.merge_history, "ts_month", ("device_id", "ts"))

        # 5. Alarms.
        self._advance_alarms(commit, events_of["alarm"])

        # 6. Command replies settle pending commands (first reply wins).
        if self.rpc_log is not None:
            acks = ingest.accepted(checked["rpc_ack"], "rpc_ack")
            log = self.rpc_log() if callable(self.rpc_log) else self.rpc_log
            commit.append("replies", command_ops.first_replies(log, acks, self.devices), join=_first_acks)
        commit.publish()
        for rows in (*checked.values(), new, batch):
            rows.unpersist()


def start_ingest_stream(spark: SparkSession, source_folder: str, store_root: str, checkpoint: str,
                        devices: DataFrame, rpc_log: DataFrame | Callable[[], DataFrame] | None = None,
                        files_per_batch: int = 1, available_now: bool = True,
                        processing_time: str = "1 second"):
    """Starts the ingest stream over landed envelope files; returns the running query.

    ``checkpoint`` keeps the stream's progress, so a restarted query resumes
    after the last committed batch and a batch that was cut short is replayed.
    """
    batch = IngestBatch(spark, store_root, devices, rpc_log)
    writer = (read_message_stream(spark, source_folder, files_per_batch).writeStream
              .foreachBatch(lambda df, batch_id: batch.apply(df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------- reading the store

def snapshot_table(spark: SparkSession, store_root: str) -> DataFrame:
    return TableStore(spark, store_root).read("realtime", SNAPSHOT_SCHEMA).select(
        "device_id", "updated_at", *[n for n, _ in ingest.REALTIME_MEASURES])


def history_table(spark: SparkSession, store_root: str) -> DataFrame:
    return TableStore(spark, store_root).read("history_energy", HISTORY_SCHEMA).select(
        "device_id", "ts", "ts_month", *ingest.ENERGY_MEASURES)


def params_table(spark: SparkSession, store_root: str) -> DataFrame:
    return TableStore(spark, store_root).read("device_para", PARAMS_SCHEMA).select("device_id", "para", "updated_at")


def open_alarms_table(spark: SparkSession, store_root: str) -> DataFrame:
    return alarm_ops.public_open(TableStore(spark, store_root).read("alarms", ALARM_STATE_SCHEMA))


def archive_table(spark: SparkSession, store_root: str) -> DataFrame:
    return alarm_ops.public_archive(TableStore(spark, store_root).read("alarm_history", ARCHIVE_SCHEMA))


def rpc_log_table(spark: SparkSession, store_root: str, rpc_log: DataFrame) -> DataFrame:
    """The command log with the first reply that any batch found for each command."""
    return command_ops.settle(rpc_log, _first_acks(TableStore(spark, store_root).read("replies", REPLIES_SCHEMA)))


def quarantine_table(spark: SparkSession, store_root: str) -> DataFrame:
    """Rejected messages, without those whose device turned out to have reported before them."""
    rows = TableStore(spark, store_root).read("quarantine", QUARANTINE_SCHEMA)
    unknown = ingest.classify_topics(rows.filter("reason = 'unknown_device'"))
    reported = first_seen_table(spark, store_root).withColumn("registered", F.lit(False))
    still = ingest.with_known(unknown, reported).filter("not known").select(*rows.columns)
    return rows.filter("reason <> 'unknown_device'").unionByName(still)


def run_batch_ingest(spark: SparkSession, envelopes: DataFrame, store_root: str, devices: DataFrame,
                     rpc_log: DataFrame | None = None) -> None:
    """Applies a whole table of envelopes as one batch: the store the stream keeps,
    written once, so later jobs read tables instead of parsing raw messages."""
    IngestBatch(spark, store_root, devices, rpc_log).apply(envelopes)


def first_seen_table(spark: SparkSession, store_root: str) -> DataFrame:
    return _first_orders(TableStore(spark, store_root).read("first_seen", FIRST_SEEN_SCHEMA))
