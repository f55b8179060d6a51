"""Device ownership: bind and unbind requests applied in order.

Requests apply in order of ``(requested_at, seq)``, each seeing the ownership
left by earlier ones. Binds alone and unbinds alone reduce to a first-claimant
rule per device and are computed with partial aggregates. In mixed sequences each
change depends on the one before; :mod:`wattline.operators.ownership_links` follows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.ingest import distinct_messages
from wattline.operators.ownership_links import BIND, CHUNK_ROWS, UNBIND, replay
from wattline.operators.paging import number_rows
from wattline.session import saved


def _requests(requests: DataFrame, devices: DataFrame, action: str | None) -> DataFrame:
    rows = distinct_messages(requests)
    if action is not None:
        rows = rows.filter(F.col("action") == action)
    return rows.join(devices.select("device_sn", F.col("id").alias("device_id"),
                                    F.col("user_id").alias("_owner")), "device_sn", "left")


def bind_devices(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Bind requests: 'bound', 'already_yours', 'conflict' or 'not_found'.

    An unowned device goes to its first claimant; later claims by the same
    user are 'already_yours' and by others 'conflict'.
    """
    rows = _requests(requests, devices, BIND).withColumn("_ord", F.struct("requested_at", "seq"))
    first = rows.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.min(F.struct("_ord", "user_id")).alias("_first"))
    rows = rows.join(first, "device_id", "left")
    owner = F.coalesce(F.col("_owner"), F.col("_first.user_id"))
    outcome = (F.when(F.col("device_id").isNull(), F.lit("not_found"))
               .when(F.col("_owner").isNull() & (F.col("_ord") == F.col("_first._ord")), F.lit("bound"))
               .when(F.col("user_id") == owner, F.lit("already_yours"))
               .otherwise(F.lit("conflict")))
    return rows.select("seq", "device_sn", "user_id", outcome.alias("outcome"))


def bound_owners(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """The devices table after bind requests."""
    first = (_requests(requests, devices, BIND).filter(F.col("device_id").isNotNull())
             .groupBy("device_id").agg(F.min(F.struct(F.struct("requested_at", "seq"), "user_id")).alias("_f")))
    joined = devices.join(first.withColumnRenamed("device_id", "id"), "id", "left")
    return joined.withColumn("user_id", F.coalesce("user_id", F.col("_f.user_id"))).drop("_f")


def unbind_devices(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Unbind requests: 'unbound' for the owner's first request, else 'not_yours' or 'not_found'."""
    rows = _requests(requests, devices, UNBIND).withColumn("_ord", F.struct("requested_at", "seq"))
    first = (rows.filter(F.col("device_id").isNotNull() & (F.col("user_id") == F.col("_owner")))
             .groupBy("device_id").agg(F.min("_ord").alias("_first")))
    rows = rows.join(first, "device_id", "left")
    outcome = (F.when(F.col("device_id").isNull(), F.lit("not_found"))
               .when(F.coalesce(F.col("_ord") == F.col("_first"), F.lit(False)), F.lit("unbound"))
               .otherwise(F.lit("not_yours")))
    return rows.select("seq", "device_sn", "user_id", outcome.alias("outcome"))


def released_owners(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """The devices table after unbind requests."""
    released = (unbind_devices(devices, requests).filter(F.col("outcome") == "unbound")
                .select("device_sn", F.lit(True).alias("_released")).distinct())
    joined = devices.join(released, "device_sn", "left")
    return joined.withColumn("user_id", F.when(F.col("_released").isNull(), F.col("user_id"))).select(*devices.columns)


def apply_ownership_requests(devices: DataFrame, requests: DataFrame,
                             chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Mixed bind and unbind requests in order.

    Returns (devices with final owner and ``changes``, outcome per request). At most
    ``chunk_rows`` requests of a device are put in order in one task.
    """
    rows = _requests(requests, devices, None)
    known = rows.filter(F.col("device_id").isNotNull()).select("device_id", "seq", "requested_at", "user_id", "action", "_owner")
    replayed = saved(replay(known, chunk_rows))
    summary = (replayed.groupBy(F.col("device_id").alias("id"))
               .agg(F.count_if("changed").alias("_changes"), F.max(F.struct("position", "owner_after")).alias("_last")))
    final = (devices.join(summary, "id", "left")
             .select("id", "device_sn",
                     F.when(F.col("_last").isNull(), F.col("user_id")).otherwise(F.col("_last.owner_after")).alias("user_id"),
                     F.coalesce("_changes", F.lit(0)).cast("bigint").alias("changes")))
    outcomes = (rows.select("seq", "device_sn", "user_id", "action").join(replayed.select("seq", "outcome"), "seq", "left")
                .withColumn("outcome", F.coalesce("outcome", F.lit("not_found"))))
    return final, outcomes


def bind_history(devices: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request that changed a device's owner, numbered per device in order."""
    _, outcomes = apply_ownership_requests(devices, requests)
    changes = (outcomes.filter(F.col("outcome").isin("bound", "unbound"))
               .join(distinct_messages(requests).select("seq", "requested_at"), "seq")
               .join(devices.select("device_sn", F.col("id").alias("device_id")), "device_sn"))
    rows = changes.select("seq", "device_id", "device_sn", "requested_at", "action",
                          F.when(F.col("outcome") == "unbound", F.col("user_id")).alias("old_user_id"),
                          F.when(F.col("outcome") == "bound", F.col("user_id")).alias("new_user_id"))
    return number_rows(rows, ["requested_at", "seq"], partition_by=["device_id"], name="change_no")
