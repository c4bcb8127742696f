"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.llm.columns import parked


def connected(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b) its root: the smallest node that it is connected to.

    Links are rewired in rounds. In the first half of a round, each node links
    its larger neighbours to the smallest node it knows; in the second half,
    its smaller neighbours. Both keep the components, and the rounds end when
    every node links to its root only, after a number of rounds that grows
    with the logarithm of the graph. Neighbours are never gathered: a node
    contributes a minimum, which is combined before the shuffle.
    """
    both = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    current = parked(both)
    state = None
    while True:
        around = current.union(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = around.groupBy("node").agg(F.min("root").alias("low"))
        lowest = lowest.select("node", F.least("low", "node").alias("low"))
        larger = (
            around.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        larger = parked(larger.distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.explode(
                F.array(F.struct(F.col("root").alias("node"), F.col("low").alias("root")), F.struct("node", F.col("low").alias("root")))
            ).alias("link")
        )
        current = parked(smaller.select("link.*").where("node > root").distinct())
        before, state = state, current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root") % 1_000_003)).first()
        if state == before:
            return current.union(current.select(F.col("root").alias("node"), "root").distinct())
