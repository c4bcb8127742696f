"""Score overviews: head-to-head matrices, score totals, score factors and box summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradescope.functions.order_statistics import exact_quantiles


def agent_label(by: str = "type", per_level: bool = True) -> Column:
    """Label of an agent: its type or name, plus '@<input_product>' when per level."""
    if by not in ("type", "name"):
        raise ValueError("by must be 'type' or 'name'")
    base = F.col(by)
    return F.concat(base, F.lit("@"), F.col("input_product").cast("string")) if per_level else base


def head_to_head(agents: DataFrame, by: str = "type", per_level: bool = True) -> DataFrame:
    """Asymmetric head-to-head scores between agent labels across worlds.

    Per world and label: score = final score of the label's scoring agent with
    the greatest agent_ord, count = the label's agents.  Labels are
    pre-aggregated per world before the self-join on the world, so the join
    pairs labels, not agents.  For each ordered pair a != b that met:
    score_sum = sum of score(a) x count(b), n = sum of count(b).
    Columns: agent, opponent, score_sum, n.
    """
    labelled = agents.withColumn("label", agent_label(by, per_level)).where(F.col("label").isNotNull())
    per_world = labelled.groupBy("tournament", "world", "label").agg(
        F.max_by(F.when(F.col("final_score").isNotNull(), F.col("final_score")),
                 F.when(F.col("final_score").isNotNull(), F.col("agent_ord"))).alias("score"),
        F.count(F.lit(1)).alias("count"),
    )
    a = per_world.where(F.col("score").isNotNull()).select(
        "tournament", "world", F.col("label").alias("agent"), "score"
    )
    b = per_world.select("tournament", "world", F.col("label").alias("opponent"), "count")
    pairs = a.join(b, ["tournament", "world"]).where(F.col("agent") != F.col("opponent"))
    return pairs.groupBy("agent", "opponent").agg(
        F.sum(F.col("score") * F.col("count")).alias("score_sum"), F.sum("count").cast("bigint").alias("n")
    )


def score_totals(agents: DataFrame, by: str = "type", per_level: bool = True) -> DataFrame:
    """Per label: sum and count of the non-null final scores.  Columns: label, score_sum, n."""
    labelled = agents.withColumn("label", agent_label(by, per_level))
    return labelled.groupBy("label").agg(
        F.sum("final_score").alias("score_sum"), F.count("final_score").cast("bigint").alias("n")
    )


QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "median", "q75")


def score_factors(agents: DataFrame, factor: str = "input_product", by: str = "type") -> DataFrame:
    """Distribution of final scores per agent type (or name) and value of an agent attribute.

    Quartiles are exact with linear interpolation between order statistics.
    Columns: type, factor, count, mean, std, min, q25, median, q75, max.
    """
    rows = agents.select(
        F.col(by).alias("type"), F.col(factor).cast("string").alias("factor"), "final_score"
    ).where(F.col("type").isNotNull() & F.col("factor").isNotNull() & F.col("final_score").isNotNull())
    return _distribution(rows, ["type", "factor"]).select(
        "type", "factor", F.col("n").alias("count"), "mean", "std", "min", *QUARTILE_NAMES, "max"
    )


def _distribution(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Numbers of rows and scores, and the distribution of the scores.

    Columns: keys..., agents, n, mean, std, min, q25, median, q75, max.
    """
    stats = rows.groupBy(F.struct(*keys).alias("_keys")).agg(
        F.count(F.lit(1)).alias("agents"),
        F.count("final_score").alias("n"),
        F.avg("final_score").alias("mean"),
        F.stddev_samp("final_score").alias("std"),
        F.min("final_score").alias("min"),
        F.max("final_score").alias("max"),
    )
    quartiles = exact_quantiles(rows, keys, "final_score", QUARTILES).select(F.struct(*keys).alias("_keys"), "quantiles")
    found = [F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(QUARTILE_NAMES)]
    return stats.join(quartiles, "_keys", "left").select("_keys.*", "agents", "n", "mean", "std", "min", *found, "max")


TEXT_FACTORS = ("tournament", "world", "config", "group")
NUMBER_FACTORS = ("input_product", "cost", "initial_balance", "is_builtin")


def score_factor_screen(agents: DataFrame, facet: str = "input_product") -> DataFrame:
    """Distribution of final scores for every agent attribute at once, by type and value of a facet.

    Default agents are left out, and an agent's config is taken from its
    world's name. Agents without a type, facet or factor value don't count for
    that factor. The value of the factor is in value_text or value_number.
    Columns: factor, facet, type, value_text, value_number, agents, n, mean, std, min, q25, median, q75, max.
    """
    played = agents.where(~F.coalesce("is_default", F.lit(False)))
    played = played.withColumn("config", F.substring_index("world", "_", 1))
    nothing = {"value_text": F.lit(None).cast("string"), "value_number": F.lit(None).cast("double")}
    values = [
        F.struct(F.lit(name).alias("factor"), *({**nothing, column: F.col(name).cast(kind)}[c].alias(c) for c in nothing))
        for names, column, kind in ((TEXT_FACTORS, "value_text", "string"), (NUMBER_FACTORS, "value_number", "double"))
        for name in names
        if name != facet
    ]
    rows = played.select(F.col(facet).cast("string").alias("facet"), "type", "final_score", F.explode(F.array(*values)).alias("f"))
    rows = rows.select("f.*", "facet", "type", "final_score").where(
        F.col("facet").isNotNull() & F.col("type").isNotNull() & (F.col("value_text").isNotNull() | F.col("value_number").isNotNull())
    )
    return _distribution(rows, ["factor", "facet", "type", "value_text", "value_number"])


def tournament_standings(agents: DataFrame) -> DataFrame:
    """Agent types of each tournament ranked by mean final score, with the worlds that each type won.

    Default agents, agents without a type or score, and worlds outside
    tournaments don't count. On a tie every type with the best score wins the
    world, and types with equal means share a rank.
    Columns: tournament, type, rank, n_agents, n_worlds, mean_score, wins.
    """
    played = agents.where(
        ~F.coalesce("is_default", F.lit(False))
        & (F.col("tournament") != "none")
        & F.col("type").isNotNull()
        & F.col("final_score").isNotNull()
    )
    in_world = played.groupBy("tournament", "world", "type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("final_score").alias("score"), F.max("final_score").alias("best")
    )
    top = F.max("best").over(Window.partitionBy("tournament", "world"))
    types = in_world.withColumn("won", (F.col("best") == top).cast("int")).groupBy("tournament", "type").agg(
        F.sum("n").alias("n_agents"),
        F.count(F.lit(1)).alias("n_worlds"),
        (F.sum("score") / F.sum("n")).alias("mean_score"),
        F.sum("won").cast("bigint").alias("wins"),
    )
    rank = F.rank().over(Window.partitionBy("tournament").orderBy(F.desc("mean_score")))
    return types.select("tournament", "type", rank.alias("rank"), "n_agents", "n_worlds", "mean_score", "wins")


def score_quantiles_approx(agents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of final scores per type, for groups too large to sort exactly.

    percentile_approx keeps a bounded sketch per group (relative rank error
    about 1 / accuracy), merged across partitions.  Columns: type, count, q25, median, q75.
    """
    rows = agents.where(F.col("type").isNotNull() & F.col("final_score").isNotNull())
    stats = rows.groupBy("type").agg(
        F.count("final_score").cast("bigint").alias("count"),
        F.percentile_approx("final_score", list(QUARTILES), accuracy).alias("_q"),
    )
    return stats.select("type", "count", F.get("_q", 0).alias("q25"), F.get("_q", 1).alias("median"),
                        F.get("_q", 2).alias("q75"))


def box_summary(agents: DataFrame, value: str = "final_score", by: str = "type") -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers at 1.5 IQR and the outlier count.

    The per-group quartiles (one small row per group) are joined back to the
    values to find the whiskers.  Columns: type, n, q1, median, q3, whisker_lo, whisker_hi, n_outliers.
    """
    rows = agents.select(F.col(by).alias("type"), F.col(value).alias("v")).where(
        F.col("type").isNotNull() & F.col("v").isNotNull()
    )
    quart = rows.groupBy("type").agg(F.count("v").alias("n")).join(exact_quantiles(rows, ["type"], "v", QUARTILES), "type")
    quart = quart.select("type", "n", *(F.get("quantiles", F.lit(i)).alias(q) for i, q in enumerate(("q1", "median", "q3"))))
    iqr = F.col("q3") - F.col("q1")
    fenced = quart.withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    joined = rows.join(fenced, "type")
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    whiskers = joined.groupBy("type").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_hi"),
        F.count(F.when(~inside, F.lit(1))).cast("bigint").alias("n_outliers"),
    )
    return quart.join(whiskers, "type").select(
        "type", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"
    )
