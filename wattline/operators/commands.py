"""Remote parameter commands: admission, outbound messages and settlement.

Admission is a join of requests to accounts and devices with a ``when`` chain
for the outcome; settlement reads pending commands and device replies of one
(request_id, device serial) in order of time, and each command takes the first
reply that arrived at or after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import fractional_seconds_between
from wattline.operators.alarms import equality_filters
from wattline.operators.paging import number_rows

# Roles allowed to send any command, and the wider staff set refused the user route.
COMMAND_ROLES = ("admin", "service")
STAFF_ROLES = ("admin", "service", "support")
# The one parameter an owner may change on their own device.
USER_PARAMETER = "control_mode"

RPC_LOG_COLUMNS = ["id", "device_id", "operator", "request_id", "para_name", "para_value",
                   "status", "message", "created_at", "confirmed_at"]
ADMISSION_COLUMNS = ["seq", "outcome", "device_id", "operator", "request_id", "para_name",
                     "para_value", "message", "status", "created_at"]


def request_id(at: Column, seq: Column) -> Column:
    """Epoch seconds of ``at`` followed by four capital letters derived from ``seq``.

    Deriving the letters from the request's sequence number (base 26) instead
    of a random draw keeps a replayed batch identical.
    """
    letters = [F.char(F.pmod(F.floor(seq / F.lit(26 ** i)), F.lit(26)) + F.lit(65))
               for i in range(3, -1, -1)]
    return F.concat(F.unix_seconds(at).cast("string"), *letters)


def _with_role(requests: DataFrame, users: DataFrame) -> DataFrame:
    return requests.join(users.select(F.col("id").alias("user_id"), "role", "username"),
                         "user_id", "left")


def _admission(rows: DataFrame, outcome: Column, operator: Column, default_message: Column) -> DataFrame:
    logged = outcome == "logged"
    message = F.when(F.col("message").isNull() | (F.col("message") == ""), default_message) \
        .otherwise(F.col("message"))
    return rows.select(
        "seq", outcome.alias("outcome"),
        F.when(logged, F.col("_device_id")).alias("device_id"),
        F.when(logged, operator).alias("operator"),
        F.when(logged, request_id(F.col("requested_at"), F.col("seq"))).alias("request_id"),
        "para_name", "para_value",
        F.when(logged, message).alias("message"),
        F.when(logged, F.lit("pending")).alias("status"),
        F.when(logged, F.col("requested_at")).alias("created_at"),
        F.col("device_sn").alias("_requested_sn"),
    )


def admit_user_commands(requests: DataFrame, users: DataFrame, devices: DataFrame) -> DataFrame:
    """Owner requests under the user rules, first failing rule wins.

    'forbidden_role' for staff or unknown users, 'forbidden_param' for any
    parameter but control_mode, 'not_found' unless the serial names a device
    the requester owns, else 'logged' with operator 'user'.
    """
    rows = _with_role(requests, users).join(
        devices.select(F.col("device_sn"), F.col("id").alias("_device_id"),
                       F.col("user_id").alias("_owner")), "device_sn", "left")
    outcome = (F.when(F.col("role").isNull() | F.col("role").isin(*STAFF_ROLES), F.lit("forbidden_role"))
               .when(F.coalesce(F.col("para_name") != USER_PARAMETER, F.lit(True)), F.lit("forbidden_param"))
               .when(F.col("_device_id").isNull()
                     | ~F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)), F.lit("not_found"))
               .otherwise(F.lit("logged")))
    default = F.format_string("user change %s = %s", F.col("para_name"), F.col("para_value"))
    return _admission(rows, outcome, F.lit("user"), default).select(*ADMISSION_COLUMNS)


def admit_staff_commands(requests: DataFrame, users: DataFrame, devices: DataFrame,
                         keep_serial: bool = False) -> DataFrame:
    """Staff requests: admin or service only; any known device and parameter.

    The operator is the requester's username.
    """
    rows = _with_role(requests, users).join(
        devices.select("device_sn", F.col("id").alias("_device_id")), "device_sn", "left")
    outcome = (F.when(~F.coalesce(F.col("role").isin(*COMMAND_ROLES), F.lit(False)), F.lit("forbidden_role"))
               .when(F.col("_device_id").isNull(), F.lit("not_found"))
               .otherwise(F.lit("logged")))
    default = F.format_string("change %s = %s", F.col("para_name"), F.col("para_value"))
    out = _admission(rows, outcome, F.col("username"), default)
    return out if keep_serial else out.select(*ADMISSION_COLUMNS)


def logged_commands(admitted: DataFrame) -> DataFrame:
    """Admitted requests as command-log rows, ready to append (id is the request seq)."""
    return admitted.filter(F.col("outcome") == "logged").select(
        F.col("seq").alias("id"), "device_id", "operator", "request_id", "para_name", "para_value",
        "status", "message", "created_at", F.lit(None).cast("timestamp").alias("confirmed_at"))


def rpc_outbox(admitted: DataFrame) -> DataFrame:
    """One outbound message per logged command, addressed by the serial as requested.

    ``admitted`` comes from :func:`admit_staff_commands` with ``keep_serial``.
    """
    logged = admitted.filter(F.col("outcome") == "logged")
    stamp = F.date_format(F.col("created_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    payload = F.to_json(F.struct("request_id", "para_name", "para_value", "operator", "message",
                                 stamp.alias("timestamp")), {"ignoreNullFields": "false"})
    return logged.select("seq", F.concat(F.lit("devices/"), F.col("_requested_sn"), F.lit("/rpc")).alias("topic"),
                         payload.alias("payload"))


def first_replies(rpc_log: DataFrame, acks: DataFrame, devices: DataFrame) -> DataFrame:
    """Per pending command id, the first matching reply by arrival order.

    Commands and replies with one request id and serial stand in one row of time, read backwards:
    a command takes the reply read last. So ids that repeat on both sides are never paired.
    """
    key = ["request_id", "device_sn"]
    pending = (rpc_log.filter(F.col("status") == "pending")
               .join(devices.select(F.col("id").alias("device_id"), "device_sn"), "device_id")
               .select(*key, F.col("created_at").alias("at"), F.lit(None).cast("bigint").alias("seq"), "id"))
    reply = F.struct(F.col("received_at").alias("ack_at"), F.col("seq").alias("ack_seq"), F.col("status").alias("ack_status"),
                     F.col("message").alias("ack_message"))
    replies = acks.select(*key, F.col("received_at").alias("at"), "seq", reply.alias("reply"))
    # At one time, replies are read before commands: they count for them.
    backwards = Window.partitionBy(*key).orderBy(F.desc("at"), F.desc_nulls_last("seq"))
    taken = F.last("reply", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (pending.unionByName(replies, allowMissingColumns=True).filter("request_id is not null and device_sn is not null and at is not null")
            .withColumn("_ack", taken).filter("id is not null and _ack is not null").groupBy("id").agg(F.min("_ack").alias("_ack")))


def reconcile_rpc(rpc_log: DataFrame, acks: DataFrame, devices: DataFrame) -> DataFrame:
    """The command log after applying device replies.

    A pending row is settled by the first reply with the same request id from
    the serial of its device that arrived at or after it was created. Status
    and confirmation time come from the reply; a null reply message keeps the
    logged one. Unmatched replies change nothing; one reply may settle several
    rows, as request ids are not unique.
    """
    return settle(rpc_log, first_replies(rpc_log, acks, devices))


def settle(rpc_log: DataFrame, first: DataFrame) -> DataFrame:
    """The command log with the replies of :func:`first_replies` written into it."""
    joined = rpc_log.join(first, "id", "left")
    hit = F.col("_ack").isNotNull()
    return joined.select(
        "id", "device_id", "operator", "request_id", "para_name", "para_value",
        F.when(hit, F.col("_ack.ack_status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.coalesce(F.col("_ack.ack_message"), F.col("message")))
         .otherwise(F.col("message")).alias("message"),
        "created_at",
        F.when(hit, F.col("_ack.ack_at")).otherwise(F.col("confirmed_at")).alias("confirmed_at"))


def unmatched_rpc_acks(rpc_log: DataFrame, acks: DataFrame, devices: DataFrame) -> DataFrame:
    """Replies that settled nothing, with the first reason that holds.

    'no_request' when no command has the request id, 'serial_mismatch' when
    none of those commands belongs to the replying serial, else
    'late_or_repeat'. ``acks`` must hold one row per message.
    """
    settling = first_replies(rpc_log, acks, devices).select(F.col("_ack.ack_seq").alias("seq")).distinct()
    unmatched = acks.join(settling, "seq", "left_anti")
    # One row per id, and one per id and serial: ids are not unique, and joining the log itself would pair them all.
    logged = rpc_log.filter("device_id is not null").select("request_id", "device_id").distinct()
    requests = logged.select("request_id").distinct().withColumn("_logged", F.lit(True))
    serials = (logged.join(devices.select(F.col("id").alias("device_id"), "device_sn"), "device_id")
               .select("request_id", "device_sn").distinct().withColumn("_sn_match", F.lit(True)))
    facts = unmatched.join(requests, "request_id", "left").join(serials, ["request_id", "device_sn"], "left")
    reason = (F.when(F.col("_logged").isNull(), F.lit("no_request"))
              .when(F.col("_sn_match").isNull(), F.lit("serial_mismatch"))
              .otherwise(F.lit("late_or_repeat")))
    return facts.select("seq", "device_sn", "request_id", reason.alias("reason"))


def command_ack_latency(settled: DataFrame) -> DataFrame:
    """Per parameter name: outcomes and reply latency in seconds."""
    latency = F.when(F.col("confirmed_at").isNotNull(),
                     fractional_seconds_between(F.col("confirmed_at"), F.col("created_at")))
    return settled.groupBy("para_name").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(~F.coalesce(F.col("status").isin("pending", "success"), F.lit(False))).alias("failed"),
        F.avg(latency).alias("mean_latency_secs"),
        F.max(latency).alias("max_latency_secs"))


def search_rpc_log(settled: DataFrame, devices: DataFrame, device_sn: str | None = None,
                   status: str | None = None, operator: str | None = None) -> DataFrame:
    """Commands with serials, newest first; commands of missing devices drop out."""
    joined = settled.join(devices.select(F.col("id").alias("device_id"), "device_sn"), "device_id")
    found = equality_filters(joined, device_sn=device_sn, status=status, operator=operator)
    found = found.select(*RPC_LOG_COLUMNS, "device_sn")
    return number_rows(found, [F.col("created_at").desc(), F.col("id").asc()])
