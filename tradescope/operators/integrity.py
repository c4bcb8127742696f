"""Checks of the compiled tables against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.constants import SYSTEM_AGENTS
from tradescope.operators.selection import restrict_to_worlds, selected_names_per_world

WORLD = ["tournament", "world"]
TERMS = ("quantity", "delivery_step", "unit_price")


def _outcome(check: str, rows: DataFrame, failed: Column) -> DataFrame:
    """Rows tested, those that fail, and the worlds with a failure.

    Rows are counted per world first, so worlds are counted without a set of them.
    """
    failed = F.coalesce(failed, F.lit(True)).cast("int")
    worlds = rows.groupBy(*WORLD).agg(F.count(F.lit(1)).alias("n"), F.sum(failed).alias("bad"))
    sums = [("checked", F.sum("n")), ("failed", F.sum("bad")), ("worlds", F.count_if(F.col("bad") > 0))]
    return worlds.agg(*(F.coalesce(s, F.lit(0)).cast("bigint").alias(c) for c, s in sums)).select(
        F.lit(check).alias("check"), "checked", "failed", "worlds"
    )


def check_dataset(agents: DataFrame, contracts: DataFrame, negotiations: DataFrame, breaches: DataFrame) -> DataFrame:
    """Broken links, unknown parties and contracts that differ from what was agreed.

    All links are within one world. Contracts are only expected to have a
    negotiation or a breach in worlds that logged any. One row per check, also
    for those without rows to test.  Columns: check, checked, failed, worlds.
    """
    roster = contracts.select(*WORLD, "seller", "buyer").join(selected_names_per_world(agents), WORLD, "left")

    def known(party: str) -> Column:
        named = F.coalesce(F.array_contains("names", F.col(party)), F.lit(False))
        return F.coalesce(named | F.col(party).isin(*SYSTEM_AGENTS), F.lit(False))

    agreed = negotiations.select(*WORLD, F.col("id").alias("negotiation"), F.struct(*TERMS).alias("agreed"))
    linked = restrict_to_worlds(contracts.where(F.col("negotiation").isNotNull()), negotiations)
    linked = linked.select(*WORLD, "negotiation", *TERMS).join(agreed, [*WORLD, "negotiation"], "left")
    same_terms = reduce(Column.__and__, (F.col(t).eqNullSafe(F.col(f"agreed.{t}")) for t in TERMS))

    concluded = contracts.select(*WORLD, F.col("id").alias("contract"), F.lit(True).alias("found"))
    breached = restrict_to_worlds(contracts.where(F.col("breached_step").isNotNull()), breaches)
    named = breaches.select(*WORLD, F.col("contract").alias("id"), F.lit(True).alias("found")).distinct()
    checks = [
        _outcome("final_score", agents, F.col("final_score").isNull()),
        _outcome("contract_party", roster, ~(known("seller") & known("buyer"))),
        _outcome("contract_negotiation", linked, F.col("agreed").isNull()),
        _outcome("agreed_terms", linked.where(F.col("agreed").isNotNull()), ~same_terms),
        _outcome("breach_contract", breaches.join(concluded, [*WORLD, "contract"], "left"), F.col("found").isNull()),
        _outcome("contract_breach", breached.join(named, [*WORLD, "id"], "left"), F.col("found").isNull()),
    ]
    return reduce(DataFrame.unionByName, checks)
