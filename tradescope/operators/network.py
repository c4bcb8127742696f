"""Trade networks: edges between sellers and buyers, node placement and edge ledgers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradescope.constants import BUYER, SELLER, SYSTEM_TYPE
from tradescope.functions.ranking import position_in_group

EDGE_COLUMNS = ("tournament", "world", "seller", "buyer", "total_price", "quantity", "unit_price", "n", "width")


def _event_window(df: DataFrame, event: str, steps: Sequence[float] | None, times: Sequence[float] | None) -> DataFrame:
    s, t = F.col(f"{event}_step"), F.col(f"{event}_relative_time")
    pred = s.isNotNull()
    if steps is not None:
        pred = pred & s.between(steps[0], steps[1])
    if times is not None:
        pred = pred & t.between(times[0], times[1])
    return df.where(F.coalesce(pred, F.lit(False)))


def trade_edges(
    contracts: DataFrame,
    event: str = "signed",
    steps: Sequence[float] | None = None,
    times: Sequence[float] | None = None,
    lo: float = 1.0,
    hi: float = 7.0,
) -> DataFrame:
    """Seller -> buyer edges per world with summed value and quantity, mean price and count.

    The width scales each edge's value between lo and hi within its world (lo
    when all edges of the world are equal).  Columns: see EDGE_COLUMNS.
    """
    return _edges(_event_window(contracts, event, steps, times), lo, hi)


def _edges(trades: DataFrame, lo: float, hi: float) -> DataFrame:
    value = F.col("quantity") * F.col("unit_price")
    edges = trades.groupBy("tournament", "world", "seller", "buyer").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total_price"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.avg("unit_price"), F.lit(0.0)).alias("unit_price"),
        F.count("quantity").alias("n"),
    )
    per_world = Window.partitionBy("tournament", "world")
    w_min, w_max = F.min("total_price").over(per_world), F.max("total_price").over(per_world)
    width = F.when(w_max == w_min, F.lit(lo)).otherwise(
        F.lit(lo) + F.lit(hi - lo) * (F.col("total_price") - w_min) / (w_max - w_min)
    )
    return edges.withColumn("width", width).select(*EDGE_COLUMNS)


def negotiation_edges(
    negotiations: DataFrame,
    condition: str = "step",
    steps: Sequence[float] | None = None,
    times: Sequence[float] | None = None,
    lo: float = 1.0,
    hi: float = 7.0,
) -> DataFrame:
    """Seller -> buyer edges per world of all negotiations, with what was agreed.

    The ranges apply to the step at which negotiations ended, or with the
    condition 'delivery_step' to the agreed delivery. A pair that never agreed
    has an edge of value 0.  Columns: see EDGE_COLUMNS.
    """
    times_of = {"step": "relative_time", "delivery_step": "delivery_relative_time"}
    if condition not in times_of:
        raise ValueError(f"condition must be one of {sorted(times_of)}")
    kept = negotiations.where(F.col(condition).isNotNull())
    for column, limits in ((condition, steps), (times_of[condition], times)):
        if limits is not None:
            kept = kept.where(F.col(column).between(*limits))
    return _edges(kept, lo, hi)


NODE_COLUMNS = ("tournament", "world", "name", "type", "level", "slot", "final_score", "cost", "weight")


def network_nodes(agents: DataFrame) -> DataFrame:
    """Agents placed by production level and slot, with SELLER and BUYER at both ends.

    level = input_product minus its least value over all agents; the global
    minimum is a one-row aggregate joined by broadcast.  Columns: see NODE_COLUMNS.
    """
    least = agents.agg(F.min("input_product").alias("_base")).withColumn("_k", F.lit(0))
    placed = agents.withColumn("_k", F.lit(0)).join(F.broadcast(least), "_k").drop("_k")
    placed = placed.withColumn("level", (F.col("input_product") - F.col("_base")).cast("int"))
    slot = F.row_number().over(Window.partitionBy("tournament", "world", "level").orderBy("agent_ord", "name")) - 1
    nodes = placed.select(
        "tournament",
        "world",
        "name",
        "type",
        "level",
        F.when(F.col("level").isNotNull(), slot).cast("int").alias("slot"),
        "final_score",
        "cost",
        (F.col("final_score") * F.col("cost")).alias("weight"),
    )
    levels = nodes.where(F.col("level").isNotNull()).groupBy("tournament", "world", "level").agg(
        F.count(F.lit(1)).alias("_size")
    )
    ends = levels.groupBy("tournament", "world").agg(
        F.min_by("_size", "level").alias("_first"), F.max_by("_size", "level").alias("_last"), F.max("level").alias("_top")
    )
    worlds = agents.select("tournament", "world").distinct().join(ends, ["tournament", "world"], "left")
    nothing = [F.lit(None).cast("double").alias(c) for c in ("final_score", "cost", "weight")]
    seller = worlds.select(
        "tournament", "world", F.lit(SELLER).alias("name"), F.lit(SYSTEM_TYPE).alias("type"),
        F.lit(-1).alias("level"), F.floor(F.coalesce(F.col("_first"), F.lit(0)) / 2).cast("int").alias("slot"),
        *nothing,
    )
    buyer = worlds.select(
        "tournament", "world", F.lit(BUYER).alias("name"), F.lit(SYSTEM_TYPE).alias("type"),
        (F.coalesce(F.col("_top"), F.lit(-1)) + 1).cast("int").alias("level"),
        F.floor(F.coalesce(F.col("_last"), F.lit(0)) / 2).cast("int").alias("slot"),
        *nothing,
    )
    return nodes.unionByName(seller).unionByName(buyer)


LEDGER_COLUMNS = (
    "tournament", "world", "seller", "buyer", "id", "position", "signed_step", "delivery_step", "quantity",
    "unit_price",
)


def pair_ledger(
    contracts: DataFrame,
    seller: str | None = None,
    buyer: str | None = None,
    steps: Sequence[float] | None = None,
    times: Sequence[float] | None = None,
) -> DataFrame:
    """The contracts behind network edges in ledger order (signing step, then delivery, nulls last).

    Columns: see LEDGER_COLUMNS.
    """
    rows = contracts
    if seller is not None:
        rows = rows.where(F.col("seller") == seller)
    if buyer is not None:
        rows = rows.where(F.col("buyer") == buyer)
    if steps is not None:
        rows = rows.where(F.coalesce(F.col("signed_step").between(steps[0], steps[1]), F.lit(False)))
    if times is not None:
        rows = rows.where(F.coalesce(F.col("signed_relative_time").between(times[0], times[1]), F.lit(False)))
    return _in_ledger_order(rows, "signed_step").select(*LEDGER_COLUMNS)


def _in_ledger_order(rows: DataFrame, step: str) -> DataFrame:
    """Number the trades of each edge by a step, then by delivery, missing ones last, then by id."""
    # Steps are non-negative, so the largest int stands for a missing step and keeps missing steps last.
    last = F.lit(2**31 - 1)
    ordered = rows.withColumns({"_step": F.coalesce(step, last), "_delivery": F.coalesce("delivery_step", last)})
    return position_in_group(ordered, ["tournament", "world", "seller", "buyer"], ["_step", "_delivery", "id"])


NEGOTIATION_LEDGER_COLUMNS = (
    "tournament", "world", "seller", "buyer", "id", "position", "step", "delivery_step", "quantity", "unit_price",
    "rounds", "timedout", "broken",
)


def negotiation_ledger(
    negotiations: DataFrame,
    worlds: Sequence[str] | None = None,
    seller: str | None = None,
    buyer: str | None = None,
    steps: Sequence[float] | None = None,
    times: Sequence[float] | None = None,
) -> DataFrame:
    """The negotiations behind network edges in ledger order (end step, then delivery, nulls last).

    Columns: see NEGOTIATION_LEDGER_COLUMNS.
    """
    rows = negotiations.select(*(c for c in NEGOTIATION_LEDGER_COLUMNS if c != "position"), "relative_time")
    if worlds is not None:
        rows = rows.where(F.col("world").isin(list(worlds)))
    for column, party in (("seller", seller), ("buyer", buyer)):
        if party is not None:
            rows = rows.where(F.col(column) == party)
    for column, limits in (("step", steps), ("relative_time", times)):
        if limits is not None:
            rows = rows.where(F.col(column).between(*limits))
    return _in_ledger_order(rows, "step").select(*NEGOTIATION_LEDGER_COLUMNS)


FLOW_KEYS = ("tournament", "world", "step", "seller_level", "buyer_level")


def level_flows(contracts: DataFrame, agents: DataFrame, event: str = "signed") -> DataFrame:
    """Trade between production levels per world and step of an event.

    Levels count from the least input_product of all agents. SELLER stands
    before the first level and BUYER after the world's last one. Parties
    without a level have a null one.  Columns: see FLOW_KEYS, then n, quantity, total_price.
    """
    # One row, so its broadcast has a fixed size.
    least = agents.agg(F.min("input_product").alias("_base"))
    levels = agents.join(F.broadcast(least)).withColumn("_level", F.col("input_product") - F.col("_base"))
    levels = levels.groupBy("tournament", "world", "name").agg(F.max("_level").alias("_level"))
    # A world's agents are bounded by the simulation, not by the data.
    levels = levels.groupBy("tournament", "world").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "_level"))).alias("_levels"), F.max("_level").alias("_top")
    )

    def level(party: str) -> Column:
        name = F.col(party)
        found = F.when(name == SELLER, F.lit(-1)).when(name == BUYER, F.col("_top") + 1)
        return found.otherwise(F.try_element_at("_levels", name)).cast("int").alias(f"{party}_level")

    rows = contracts.where(F.col(f"{event}_step").isNotNull()).join(levels, ["tournament", "world"], "left")
    rows = rows.select(
        "tournament", "world", F.col(f"{event}_step").alias("step"), level("seller"), level("buyer"), "quantity", "unit_price"
    )
    return rows.groupBy(*FLOW_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("total_price"),
    )
