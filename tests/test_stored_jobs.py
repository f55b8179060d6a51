"""Jobs on the store write what the queries over the landed tables return."""

from __future__ import annotations

from pyspark.sql import functions as F

from wattline.operators import commands
from wattline.streaming.ingest import run_batch_ingest

AS_OF = "2026-06-30T23:59:59Z"


def _same(a, b) -> bool:
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_request_ids_are_settled_without_pairs(spark):
    """Made-up: one request id stands on 10,000 commands and 10,000 replies."""
    n = 10_000
    at = F.timestamp_seconds(F.lit(1_780_000_000) + F.col("id") * 10)
    log = spark.range(n).select("id", F.lit(1).cast("bigint").alias("device_id"), F.lit("r").alias("request_id"),
                                F.lit("pending").alias("status"), at.alias("created_at"))
    acks = spark.range(n).select((F.col("id") + 5).alias("seq"), F.lit("r").alias("request_id"), F.lit("SN1").alias("device_sn"),
                                 (at + F.expr("interval 10 seconds")).alias("received_at"), F.lit("success").alias("status"), F.lit("").alias("message"))
    devices = spark.createDataFrame([(1, "SN1")], "id bigint, device_sn string")
    found = commands.first_replies(log, acks, devices).select("id", "_ack.ack_seq").collect()
    assert {r.id: r.ack_seq for r in found} == {i: max(i - 1, 0) + 5 for i in range(n)}
