"""Exact quantiles of groups of any size.

Equal values of a group are counted first. The distinct values are then dealt
out in ranges of (group, value), and counts per group and range tell which
ranges hold the values that a quantile lies between. Only these are sorted, so
no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradescope.sources.dataset import shared_folder


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, fractions: Sequence[float]) -> DataFrame:
    """Quantiles of the non-null values of each group, with linear interpolation between neighbours.

    Nulls in the group's columns form groups of their own. Groups without a
    value have no row. Columns: group..., quantiles (one for each fraction).
    """
    shared_folder(df.sparkSession)
    rows = df.select(F.struct(*group).alias("_group"), F.col(value).cast("double").alias("_value"))
    counted = rows.where(F.col("_value").isNotNull()).groupBy("_group", "_value").agg(F.count(F.lit(1)).alias("_n"))
    # Computed once: a second run of the range partitioning may cut the rows elsewhere.
    ranged = counted.repartitionByRange("_group", "_value").withColumn("_range", F.spark_partition_id()).checkpoint()

    whole = Window.partitionBy("_group")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_group", "_range").agg(F.sum("_n").alias("_size"))
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    ranges = ranges.withColumn("_last", F.sum("_size").over(whole) - 1)
    places = [F.lit(float(f)) * F.col("_last") for f in fractions]
    wanted = [rank for place in places for rank in (F.floor(place), F.ceil(place))]

    def within(rank, start, size):
        return (rank >= start) & (rank < start + size)

    holds_one = F.lit(False)
    for rank in wanted:
        holds_one |= within(rank, F.col("_before"), F.col("_size"))
    rows = ranged.join(ranges.where(holds_one), ["_group", "_range"])
    so_far = Window.partitionBy("_group", "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_start", F.col("_before") + F.sum("_n").over(so_far) - F.col("_n"))
    found = [F.max(F.when(within(rank, F.col("_start"), F.col("_n")), F.col("_value"))) for rank in wanted]
    picked = rows.groupBy("_group", "_last").agg(F.array(*found).alias("_found"))
    quantiles = [
        F.get("_found", F.lit(2 * i)) * (1 - (place - F.floor(place)))
        + F.get("_found", F.lit(2 * i + 1)) * (place - F.floor(place))
        for i, place in enumerate(places)
    ]
    return picked.select("_group.*", F.array(*quantiles).alias("quantiles"))
