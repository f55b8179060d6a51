"""Mixed bind and unbind requests applied in order by links between ownership changes.

A bind that succeeds is undone by the same user's next unbind, and an unbind that succeeds is
followed by the device's next bind, whoever asks. So each request knows which request would
change the owner next if it changed the owner itself. The changes that do happen are those on
the way from a device's first change. They are found by pointer doubling: links that skip
1, 2, 4, ... changes reach twice as many in each step, so a device with a million changes
takes twenty steps. All steps are joins on requests; none gathers a device in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.paging import number_rows
from wattline.session import saved

BIND, UNBIND = "bind", "unbind"
# Requests of one device that are put in order in one task.
CHUNK_ROWS = 100_000


def _nearest(rows: DataFrame, keys: list[str], value: Column, name: str, ahead: bool) -> DataFrame:
    """Adds ``name``: the nearest ``value`` that isn't null, from each row on, or up to it unless ``ahead``.

    Values must rise with the position. A chunk is read on its own; what lies beyond it comes
    from one row per chunk.
    """
    best, order = (F.min, F.desc) if ahead else (F.max, F.asc)
    rows = rows.withColumn("_value", value)
    inside = Window.partitionBy(*keys, "chunk").orderBy(order("position")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = Window.partitionBy(*keys).orderBy(order("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy(*keys, "chunk").agg(best("_value").alias("_best"))
              .select(*keys, "chunk", best("_best").over(beyond).alias("_beyond")).filter("_beyond is not null"))
    return (rows.withColumn("_inside", best("_value").over(inside)).join(chunks, [*keys, "chunk"], "left")
            .withColumn(name, F.coalesce("_inside", "_beyond")).drop("_value", "_inside", "_beyond"))


def _changes(rows: DataFrame) -> DataFrame:
    """The requests (``device_id``, ``position``) that change an owner."""
    is_bind, is_unbind = F.col("action") == BIND, F.col("action") == UNBIND
    linked = _nearest(rows, ["device_id"], F.when(is_bind, F.col("position")), "next_bind", ahead=True)
    linked = _nearest(linked, ["device_id", "user_id"], F.when(is_unbind, F.col("position")), "next_unbind", ahead=True)
    following = F.when(is_bind, F.col("next_unbind")).when(is_unbind, F.col("next_bind"))
    linked = saved(linked.select("device_id", "position", "user_id", "action", "_owner", following.alias("next")))
    can_start = F.when(F.col("_owner").isNull(), is_bind).otherwise(is_unbind & (F.col("user_id") == F.col("_owner")))
    reached = linked.filter(can_start).groupBy("device_id").agg(F.min("position").alias("position"))
    links = linked.filter("next is not null").select("device_id", "position", "next")
    reached = saved(reached)
    while True:
        # What is reached so far is the first 2^k changes of each device, and a link skips 2^k.
        landed = saved(reached.join(links, ["device_id", "position"]).select("device_id", F.col("next").alias("position")))
        if landed.isEmpty():
            return reached
        reached = reached.unionByName(landed)
        # Devices whose changes have all been reached need no longer links.
        onward = links.join(landed.select("device_id").distinct(), "device_id", "left_semi")
        second = onward.select("device_id", F.col("position").alias("next"), F.col("next").alias("after"))
        links = saved(onward.join(second, ["device_id", "next"]).select("device_id", "position", F.col("after").alias("next")))


def replay(requests: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Outcome of each request to a known device, in order of ``(requested_at, seq)``.

    ``requests`` holds ``device_id, seq, requested_at, user_id, action`` and ``_owner``, the
    device's owner before all requests. Adds ``position``, ``changed``, ``outcome`` and
    ``owner_after``. Requests without a user change nothing; other actions are 'ignored'.
    """
    numbered = number_rows(requests, ["requested_at", "seq"], partition_by=["device_id"])
    rows = numbered.withColumn("chunk", F.expr(f"(position - 1) div {chunk_rows}"))
    changes = _changes(rows.filter(F.col("user_id").isNotNull() & F.col("action").isin(BIND, UNBIND)))
    marked = (rows.join(changes.withColumn("changed", F.lit(True)), ["device_id", "position"], "left")
              .withColumn("changed", F.coalesce("changed", F.lit(False))))
    new_owner = F.when(F.col("action") == BIND, F.col("user_id"))
    last_change = F.when(F.col("changed"), F.struct("position", new_owner.alias("owner")))
    known = _nearest(marked, ["device_id"], last_change, "_last", ahead=False)
    owner = F.when(F.col("_last").isNull(), F.col("_owner")).otherwise(F.col("_last.owner"))
    outcome = (F.when(F.col("action") == BIND, F.when(F.col("changed"), "bound")
                      .when(F.col("owner_after") == F.col("user_id"), "already_yours").otherwise("conflict"))
               .when(F.col("action") == UNBIND, F.when(F.col("changed"), "unbound").otherwise("not_yours"))
               .otherwise("ignored"))
    return known.withColumn("owner_after", owner).withColumn("outcome", outcome).drop("_last", "chunk")
