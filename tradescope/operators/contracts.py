"""Contracts, their per-step statistics and the breaches of each world.

Raw event rows are de-duplicated on (file, id) first: that shuffle is keyed
on the contract id, so a world holding a third of all rows still spreads over
every task.  Only then are they joined to their world's context; that join is
planned by AQE (broadcast while the world table is small, otherwise a
sort-merge join whose skewed partitions AQE splits).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.constants import EVENTS, MEASURES, TRADE_METRICS
from tradescope.functions.columns import relative_time, short_type, step_or_null, text_list
from tradescope.functions.copies import without_copies

# Raw column holding each lifecycle event's step.
EVENT_SOURCES = {
    "delivery": "delivery_time",
    "signed": "signed_at",
    "nullified": "nullified_at",
    "concluded": "concluded_at",
    "executed": "executed_at",
    "erred": "erred_at",
    "dropped": "dropped_at",
}

CONTRACT_COLUMNS = (
    "tournament", "world", "id", "seller", "buyer", "seller_type", "buyer_type", "product", "quantity",
    "unit_price", "n_neg_steps", "n_neg_relative_times", "negotiation", "breaches",
    *[c for e in EVENTS for c in (f"{e}_step", f"{e}_relative_time")],
)

PARTY_KEYS = ("product", "seller", "buyer", "seller_type", "buyer_type")


def has_breach_text(breaches: Column) -> Column:
    """True if a contract's breach list names at least one breach."""
    trimmed = F.trim(breaches)
    return breaches.isNotNull() & (trimmed != "") & (trimmed != "[]")


def build_contracts(contract_log: DataFrame, context: DataFrame) -> DataFrame:
    """Each valid world's contracts, normalised.

    contracts.csv is read where it is listed, else contracts_full_info.csv.
    Columns: see CONTRACT_COLUMNS (plus the internal folder column).
    """
    deduped = without_copies(contract_log)
    ctx = context.select(
        "folder", "tournament", "world", "n_steps", F.col("contracts_file").alias("file_path")
    ).where(F.col("file_path").isNotNull())
    rows = deduped.join(ctx, "file_path")
    n_steps = F.col("n_steps")
    steps = {e: step_or_null(F.col(src)) for e, src in EVENT_SOURCES.items()}
    steps["breached"] = F.when(
        steps["signed"].isNotNull() & has_breach_text(F.col("breaches")), steps["delivery"]
    ).cast("int")
    event_columns = []
    for e in EVENTS:
        event_columns += [steps[e].alias(f"{e}_step"), relative_time(steps[e], n_steps).alias(f"{e}_relative_time")]
    return rows.select(
        "folder",
        "tournament",
        "world",
        "id",
        "seller",
        "buyer",
        short_type(F.col("seller_type")).alias("seller_type"),
        short_type(F.col("buyer_type")).alias("buyer_type"),
        F.substring("product_name", 2, 1 << 20).try_cast("int").alias("product"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("n_neg_steps").cast("int").alias("n_neg_steps"),
        relative_time(F.col("n_neg_steps"), n_steps).alias("n_neg_relative_times"),
        F.col("negotiation_id").alias("negotiation"),
        "breaches",
        *event_columns,
        "n_steps",
    )


STAT_KEYS = ("tournament", "world", *PARTY_KEYS, "step")

CONTRACT_STATS_COLUMNS = (*STAT_KEYS[:2], *PARTY_KEYS, "step", "relative_time", *TRADE_METRICS)


def build_contract_stats(contracts: DataFrame) -> DataFrame:
    """Per world, product, party pair, party types and step: the trade of each lifecycle event.

    Each contract is exploded once into the (event, step) pairs that fall in
    [0, n_steps); a single aggregation with per-event conditional sums
    replaces a pivot.  When an event's quantity is 0 its four measures are 0.
    Columns: see CONTRACT_STATS_COLUMNS.
    """
    keyed = contracts.where(
        F.col("product").isNotNull()
        & F.col("seller").isNotNull()
        & F.col("buyer").isNotNull()
        & F.col("seller_type").isNotNull()
        & F.col("buyer_type").isNotNull()
    )
    happenings = F.filter(
        F.array(*[F.struct(F.lit(i).alias("e"), F.col(f"{e}_step").alias("step")) for i, e in enumerate(EVENTS)]),
        lambda h: h["step"].isNotNull() & (h["step"] >= 0) & (h["step"] < F.col("n_steps")),
    )
    exploded = keyed.select(
        "folder", "tournament", "world", *PARTY_KEYS, "quantity", "unit_price", "n_steps",
        F.explode(happenings).alias("h"),
    ).select("*", F.col("h.e").alias("e"), F.col("h.step").alias("step"))
    value = F.col("quantity") * F.col("unit_price")
    aggs = []
    for i, e in enumerate(EVENTS):
        hit = F.col("e") == i
        aggs += [
            F.sum(F.when(hit, F.col("quantity"))).alias(f"_{e}_q"),
            F.count(F.when(hit, F.lit(1))).alias(f"_{e}_n"),
            F.sum(F.when(hit & F.col("unit_price").isNotNull(), value)).alias(f"_{e}_v"),
        ]
    grouped = exploded.groupBy("tournament", "world", *PARTY_KEYS, "step").agg(
        F.first("n_steps").alias("n_steps"), *aggs
    )
    measures = []
    for e in EVENTS:
        q = F.coalesce(F.col(f"_{e}_q"), F.lit(0)).cast("bigint")
        n = F.col(f"_{e}_n").cast("bigint")
        v = F.coalesce(F.col(f"_{e}_v"), F.lit(0.0)).cast("double")
        zero = q == 0
        price = F.when(zero, F.lit(0.0)).otherwise(F.try_divide(v, q.cast("double")))
        measures += [
            F.when(zero, F.lit(0)).otherwise(q).cast("bigint").alias(f"{e}_quantity"),
            F.when(zero, F.lit(0)).otherwise(n).cast("bigint").alias(f"{e}_count"),
            price.alias(f"{e}_unit_price"),
            F.when(zero, F.lit(0.0)).otherwise(q.cast("double") * price).alias(f"{e}_total_price"),
        ]
    return grouped.select(
        "tournament", "world", *PARTY_KEYS, "step",
        relative_time(F.col("step"), F.col("n_steps")).alias("relative_time"),
        *measures,
    )


ROLLUP_COLUMNS = ("tournament", "world", "product", "party", "party_type", "step", "relative_time", *TRADE_METRICS)


def rollup_by_party(contract_stats: DataFrame, side: str = "seller") -> DataFrame:
    """Contract statistics summed to one side: per (world, product, party, party type, step).

    Unit prices are recomputed as total / quantity (0 when the quantity is 0),
    so quantity and value totals are conserved.
    Columns: see ROLLUP_COLUMNS.
    """
    if side not in ("seller", "buyer"):
        raise ValueError("side must be 'seller' or 'buyer'")
    sums = []
    for e in EVENTS:
        for m in ("quantity", "count", "total_price"):
            sums.append(F.sum(f"{e}_{m}").alias(f"{e}_{m}"))
    grouped = contract_stats.groupBy(
        "tournament", "world", "product", F.col(side).alias("party"), F.col(f"{side}_type").alias("party_type"), "step"
    ).agg(F.first("relative_time").alias("relative_time"), *sums)
    measures = []
    for e in EVENTS:
        q, t = F.col(f"{e}_quantity"), F.col(f"{e}_total_price")
        measures += [
            q.cast("bigint").alias(f"{e}_quantity"),
            F.col(f"{e}_count").cast("bigint").alias(f"{e}_count"),
            F.when(q == 0, F.lit(0.0)).otherwise(F.try_divide(t, q.cast("double"))).alias(f"{e}_unit_price"),
            t.cast("double").alias(f"{e}_total_price"),
        ]
    return grouped.select("tournament", "world", "product", "party", "party_type", "step", "relative_time", *measures)


BREACH_COLUMNS = (
    "tournament", "world", "id", "contract", "type", "perpetrator", "perpetrator_type", "victims", "victim",
    "step", "relative_time", "level", "resolved",
)


def build_breaches(breach_log: DataFrame, context: DataFrame) -> DataFrame:
    """Each valid world's breaches with world, relative time, victims as a list and the first victim.

    Columns: see BREACH_COLUMNS (plus the internal folder column).
    """
    deduped = without_copies(breach_log)
    ctx = context.select("folder", "tournament", "world", "n_steps", F.col("breaches_file").alias("file_path"))
    rows = deduped.join(ctx, "file_path")
    step = step_or_null(F.col("step"))
    victims = text_list(F.col("victims"))
    return rows.select(
        "folder",
        "tournament",
        "world",
        "id",
        F.col("contract_id").alias("contract"),
        "type",
        "perpetrator",
        short_type(F.col("perpetrator_type")).alias("perpetrator_type"),
        victims.alias("victims"),
        F.get(victims, 0).alias("victim"),
        step.alias("step"),
        relative_time(step, F.col("n_steps")).alias("relative_time"),
        F.col("level").cast("double").alias("level"),
        F.col("resolved").cast("boolean").alias("resolved"),
    )


def with_total_price(trades: DataFrame) -> DataFrame:
    """quantity x unit_price (null if either is null)."""
    return trades.withColumn("total_price", F.col("quantity") * F.col("unit_price"))


def exogenous(by: str = "party") -> Column:
    """Predicate of exogenous trades: with a system party, or concluded without negotiation rounds."""
    if by == "party":
        return (F.col("seller") == "SELLER") | (F.col("buyer") == "BUYER")
    if by == "rounds":
        return F.coalesce(F.col("n_neg_steps") < 1, F.lit(False))
    raise ValueError("by must be 'party' or 'rounds'")


def filter_exogenous(contracts: DataFrame, by: str = "party", keep: bool = False) -> DataFrame:
    """Keep only the exogenous contracts (keep=True) or only the others (keep=False)."""
    pred = exogenous(by)
    return contracts.where(pred if keep else ~pred)


def filter_by_time(
    df: DataFrame,
    steps: Sequence[float] | None = (10, 30),
    times: Sequence[float] | None = (0.0, 0.5),
    events: Sequence[str] = ("signed", "concluded"),
) -> DataFrame:
    """Rows for which some event's step and relative time both fall in the inclusive ranges.

    A null step or time fails for that event; a range given as None does not restrict.
    """
    clauses = []
    for e in events:
        s, t = F.col(f"{e}_step"), F.col(f"{e}_relative_time")
        clause = F.lit(True)
        if steps is not None:
            clause = clause & s.between(steps[0], steps[1])
        else:
            clause = clause & s.isNotNull()
        if times is not None:
            clause = clause & t.between(times[0], times[1])
        else:
            clause = clause & t.isNotNull()
        clauses.append(F.coalesce(clause, F.lit(False)))
    pred = clauses[0]
    for c in clauses[1:]:
        pred = pred | c
    return df.where(pred)


def measure_columns(metrics: Sequence[str] | None = None) -> tuple[str, ...]:
    """The trade measure columns asked for (all 32 by default)."""
    if metrics is None:
        return TRADE_METRICS
    unknown = [m for m in metrics if m not in TRADE_METRICS]
    if unknown:
        raise ValueError(f"unknown trade measures: {unknown}; known are <event>_<{'|'.join(MEASURES)}>")
    return tuple(metrics)
