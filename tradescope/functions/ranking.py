"""Positions in a global order without moving a whole table into one task.

A window without PARTITION BY sends every row to a single task.  Here the rows
are range-partitioned on the order keys, numbered inside each partition, and
shifted by the row count of the earlier partitions.  Only one small row per
partition is aggregated centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradescope.sources.dataset import shared_folder


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position of each row in the total order `order` (ties broken by the keys given)."""
    shared_folder(df.sparkSession)
    # Computed once: a second run of the range partitioning may cut the rows elsewhere.
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )


def position_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """Add a 1-based position of each row within its group, in the order of some columns.

    Rows are dealt out in ranges of (group, order), so a large group spreads
    over several tasks. Columns must not be null in `group`.
    """
    shared_folder(df.sparkSession)
    keys = [*group, *order]
    ranged = df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*group, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_pid").orderBy(*order)
    numbered = ranged.join(offsets, [*group, "_pid"])
    return numbered.withColumn(name, (F.col("_before") + F.row_number().over(within)).cast("int")).drop("_pid", "_before")
