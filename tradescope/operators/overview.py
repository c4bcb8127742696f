"""Per-agent, per-world and per-breach-kind summaries over the compiled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.constants import BUYER, SELLER


def agent_trade_summary(agents: DataFrame, contracts: DataFrame, breaches: DataFrame) -> DataFrame:
    """Per agent: contracts sold and bought, signed value on each side, breaches committed, final score.

    Each side is aggregated per (world, party) before the join, so the joins
    meet one row per agent and side.  Columns: tournament, world, name, type, final_score, n_sold,
    n_bought, signed_sold_value, signed_bought_value, n_breaches.
    """
    signed_value = F.when(F.col("signed_step").isNotNull(), F.col("quantity") * F.col("unit_price"))

    def side(party: str, prefix: str) -> DataFrame:
        return contracts.groupBy("tournament", "world", F.col(party).alias("name")).agg(
            F.count(F.lit(1)).alias(f"n_{prefix}"), F.sum(signed_value).alias(f"signed_{prefix}_value")
        )

    committed = breaches.groupBy("tournament", "world", F.col("perpetrator").alias("name")).agg(
        F.count(F.lit(1)).alias("n_breaches")
    )
    keys = ["tournament", "world", "name"]
    out = (
        agents.select("tournament", "world", "name", "type", "final_score")
        .join(side("seller", "sold"), keys, "left")
        .join(side("buyer", "bought"), keys, "left")
        .join(committed, keys, "left")
    )
    return out.select(
        *keys,
        "type",
        "final_score",
        F.coalesce(F.col("n_sold"), F.lit(0)).cast("bigint").alias("n_sold"),
        F.coalesce(F.col("n_bought"), F.lit(0)).cast("bigint").alias("n_bought"),
        F.coalesce(F.col("signed_sold_value"), F.lit(0.0)).alias("signed_sold_value"),
        F.coalesce(F.col("signed_bought_value"), F.lit(0.0)).alias("signed_bought_value"),
        F.coalesce(F.col("n_breaches"), F.lit(0)).cast("bigint").alias("n_breaches"),
    )


def world_trade_overview(worlds: DataFrame, contracts: DataFrame, negotiations: DataFrame) -> DataFrame:
    """One row per world: contract lifecycle counts, signed value, negotiations, agreement rate, exogenous count.

    Columns: tournament, world, config, n_steps, n_contracts, n_signed, n_executed, n_breached,
    signed_value, n_negotiations, agreement_rate, n_exogenous.
    """
    signed = F.col("signed_step").isNotNull()
    c = contracts.groupBy("tournament", "world").agg(
        F.count(F.lit(1)).alias("n_contracts"),
        F.count(F.when(signed, F.lit(1))).alias("n_signed"),
        F.count("executed_step").alias("n_executed"),
        F.count("breached_step").alias("n_breached"),
        F.sum(F.when(signed, F.col("quantity") * F.col("unit_price"))).alias("signed_value"),
        F.count(F.when((F.col("seller") == SELLER) | (F.col("buyer") == BUYER), F.lit(1))).alias("n_exogenous"),
    )
    agreed = ~F.coalesce(F.col("broken"), F.lit(False)) & ~F.coalesce(F.col("timedout"), F.lit(False))
    n = negotiations.groupBy("tournament", "world").agg(
        F.count(F.lit(1)).alias("n_negotiations"), F.count(F.when(agreed, F.lit(1))).alias("_n_agreed")
    )
    keys = ["tournament", "world"]
    out = worlds.select("tournament", "world", "config", "n_steps").join(c, keys, "left").join(n, keys, "left")
    n_neg = F.coalesce(F.col("n_negotiations"), F.lit(0))
    return out.select(
        *keys,
        "config",
        "n_steps",
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("n_contracts", "n_signed", "n_executed", "n_breached")],
        F.coalesce(F.col("signed_value"), F.lit(0.0)).alias("signed_value"),
        n_neg.cast("bigint").alias("n_negotiations"),
        F.when(n_neg > 0, F.col("_n_agreed") / n_neg).alias("agreement_rate"),
        F.coalesce(F.col("n_exogenous"), F.lit(0)).cast("bigint").alias("n_exogenous"),
    )


def breach_summary_by_type(breaches: DataFrame) -> DataFrame:
    """Breaches per perpetrator type and breach kind: count, mean level, resolved and unknown counts.

    Columns: perpetrator_type, type, n, mean_level, n_resolved, n_unknown.
    """
    return breaches.groupBy("perpetrator_type", "type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("level").alias("mean_level"),
        F.count(F.when(F.col("resolved"), F.lit(1))).cast("bigint").alias("n_resolved"),
        F.count(F.when(F.col("resolved").isNull(), F.lit(1))).cast("bigint").alias("n_unknown"),
    )
