"""Ordered numbering and pages that scale past one partition.

A window with no ``partitionBy`` moves every row into one task, and a window
per owner puts a large installer account into one task. :func:`number_rows`
instead sorts by range (balanced partitions), records each row's partition and
offset inside it, counts rows per partition (one tiny table), and adds the
counts of the partitions before. The sorted rows are checkpointed to the
shared checkpoint folder first, so the numbering cannot change if a task or
executor is lost and recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import checkpoint_dir

_PART_BITS = 33  # monotonically_increasing_id: partition index above bit 33


def _sort_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list[Column | str], partition_by: list[str] | None = None,
                name: str = "position") -> DataFrame:
    """Adds ``name``: 1, 2, ... by ``order`` within each ``partition_by`` group.

    ``order`` must be a total order (end it with a unique key) so numbering is
    deterministic. Skewed groups are split over many tasks like any other rows.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    groups = list(partition_by or [])
    sorted_rows = (df.orderBy(*[F.col(g).asc_nulls_first() for g in groups], *_sort_cols(order))
                   .withColumn("_rid", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _PART_BITS)
    local = F.col("_rid") - F.shiftleft(part, _PART_BITS)
    rows = sorted_rows.withColumns({"_part": part, "_local": local})
    # One row per (partition, group): how many rows it holds and where they start.
    spans = rows.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_local").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1) \
        if groups else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = ["_part", *groups]
    joined = rows.join(spans.select(*keys, "_offset", "_first"), on=[
        rows[k].eqNullSafe(spans[k]) for k in keys]) if groups else \
        rows.join(F.broadcast(spans.select("_part", "_offset", "_first")), "_part")
    if groups:
        joined = joined.select(rows["*"], spans["_offset"], spans["_first"])
    numbered = joined.withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1)
                                 .cast("bigint"))
    return numbered.drop("_rid", "_part", "_local", "_offset", "_first")


def page(df: DataFrame, page_no: int | None, page_size: int = 20, name: str = "position") -> DataFrame:
    """Rows of one page of a numbered result; ``None`` keeps every row.

    Pages count from 1 and hold 1 to 200 rows.
    """
    if page_no is None:
        return df
    if page_no < 1 or not 1 <= page_size <= 200:
        raise ValueError("page starts at 1 and page_size lies in 1..200")
    lo = (page_no - 1) * page_size + 1
    return df.filter(F.col(name).between(lo, lo + page_size - 1))
