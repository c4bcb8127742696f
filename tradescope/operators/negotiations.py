"""Negotiations, their offers, round-by-round traces and contract lineage.

The Python literals of the negotiation log (agreement tuples, issue lists and
the offers dict) are rewritten to JSON and parsed with ``from_json``; they are
data and are never evaluated.  A negotiation's offers all live in one row, so
the offer index and the trace order are computed with higher-order array
functions inside that row rather than with a window (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.functions.columns import nan_to_null, python_literal_to_json, relative_time, step_or_null
from tradescope.functions.copies import without_copies

NEGOTIATION_COLUMNS = (
    "tournament", "world", "id", "buyer", "seller", "caller", "buyer_type", "seller_type", "product", "rounds",
    "step", "relative_time", "timedout", "broken", "quantity", "delivery_step", "unit_price",
    "delivery_relative_time", "min_quantity", "max_quantity", "min_delivery_step", "max_delivery_step",
    "min_unit_price", "max_unit_price",
)

OFFER_COLUMNS = (
    "tournament", "world", "negotiation", "sender", "receiver", "sender_type", "receiver_type", "caller", "round",
    "index", "step", "relative_time", "product", "quantity", "delivery_step", "unit_price",
    "delivery_relative_time", "timedout", "broken",
)

_OFFER_ENTRIES = "array<struct<sender:string,sender_ord:int,round:int,index:int,terms:array<double>>>"

_RANGE = r"\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)"


def agreement_terms(agreement: Column) -> Column:
    """An agreement '(q, t, p)' as array<double>; null, blank or 'none' (any case) give null."""
    trimmed = F.trim(agreement)
    missing = agreement.isNull() | (trimmed == "") | (F.lower(trimmed) == "none")
    terms = F.from_json(python_literal_to_json(trimmed), "array<double>")
    return F.when(~missing, F.transform(terms, nan_to_null))


def _non_negative(x: Column) -> Column:
    return F.when(x >= 0, x)


def _issue_bounds(issues: Column, i: int) -> tuple[Column, Column]:
    """Low and high bound of the i-th issue string 'name: (lo, hi)', read after its last ':'."""
    text = F.substring_index(F.get(issues, i), ":", -1)
    lo = F.regexp_extract(text, _RANGE, 1).try_cast("double")
    hi = F.regexp_extract(text, _RANGE, 2).try_cast("double")
    return lo, hi


def build_negotiations(negotiation_log: DataFrame, context: DataFrame) -> DataFrame:
    """Each valid world's negotiations, normalised, with the parsed offers kept for later steps.

    Columns: see NEGOTIATION_COLUMNS, plus folder, n_steps, offers_map and roster, the types of
    those who took part (internal).
    """
    deduped = without_copies(negotiation_log)
    ctx = context.select(
        "folder", "tournament", "world", "n_steps", "roster", F.col("negotiations_file").alias("file_path")
    )
    # Each literal is parsed in a step of its own: an expression used by several columns would be parsed for each.
    rows = deduped.join(ctx, "file_path").withColumns({
        "_terms": agreement_terms(F.col("agreement")),
        "_issues": F.from_json("issues", "array<string>"),
        "_offers": F.from_json(python_literal_to_json(F.col("offers")), "map<string,array<array<double>>>"),
    })
    terms = F.col("_terms")
    step = step_or_null(F.col("ended_at"))
    n_steps = F.col("n_steps")
    q_lo, q_hi = _issue_bounds(F.col("_issues"), 0)
    t_lo, t_hi = _issue_bounds(F.col("_issues"), 1)
    p_lo, p_hi = _issue_bounds(F.col("_issues"), 2)
    delivery = _non_negative(F.get(terms, 1)).try_cast("int")
    roster = F.col("roster")
    senders = F.coalesce(F.map_keys("_offers"), F.array().cast("array<string>"))

    def took_part(name: Column, _: Column) -> Column:
        return name.eqNullSafe(F.col("buyer")) | name.eqNullSafe(F.col("seller")) | F.array_contains(senders, name)

    return rows.select(
        "folder",
        "tournament",
        "world",
        "id",
        "buyer",
        "seller",
        "caller",
        F.try_element_at(roster, F.col("buyer")).alias("buyer_type"),
        F.try_element_at(roster, F.col("seller")).alias("seller_type"),
        F.col("product").cast("int").alias("product"),
        (F.col("step") - 1).cast("int").alias("rounds"),
        step.alias("step"),
        relative_time(step, n_steps).alias("relative_time"),
        F.col("timedout").cast("boolean").alias("timedout"),
        F.col("broken").cast("boolean").alias("broken"),
        _non_negative(F.get(terms, 0)).try_cast("bigint").alias("quantity"),
        delivery.alias("delivery_step"),
        _non_negative(F.get(terms, 2)).alias("unit_price"),
        relative_time(delivery, n_steps).alias("delivery_relative_time"),
        q_lo.try_cast("bigint").alias("min_quantity"),
        q_hi.try_cast("bigint").alias("max_quantity"),
        t_lo.try_cast("int").alias("min_delivery_step"),
        t_hi.try_cast("int").alias("max_delivery_step"),
        p_lo.alias("min_unit_price"),
        p_hi.alias("max_unit_price"),
        F.col("_offers").alias("offers_map"),
        "n_steps",
        F.map_filter(roster, took_part).alias("roster"),
    )


def offer_entries(offers_map: Column) -> Column:
    """Offers dict as an ordered array of (sender, sender_ord, round, index, terms).

    round is the position in the sender's list; index the position among all
    entries, taking the senders' lists in the literal's key order.
    """
    offers_map = F.coalesce(offers_map, F.create_map().cast("map<string,array<array<double>>>"))
    senders = F.transform(
        F.map_entries(offers_map), lambda e, k: F.struct(e["key"].alias("sender"), e["value"].alias("offers"), k.alias("ord"))
    )

    def with_offers(seen: Column, s: Column) -> Column:
        return F.concat(seen, F.transform(
            s["offers"],
            lambda o, r: F.struct(
                s["sender"].alias("sender"), s["ord"].alias("sender_ord"), r.alias("round"),
                (F.size(seen) + r).alias("index"), o.alias("terms"),
            ),
        ))

    return F.aggregate(senders, F.array().cast(_OFFER_ENTRIES), with_offers)


def build_offers(negotiations: DataFrame) -> DataFrame:
    """One row per offer of each negotiation, with sender, receiver, round and index.

    Columns: see OFFER_COLUMNS.
    """
    exploded = negotiations.select(
        "tournament", "world", F.col("id").alias("negotiation"), "buyer", "seller", "caller", "step",
        "relative_time", "product", "timedout", "broken", "n_steps", "roster",
        F.explode(offer_entries(F.col("offers_map"))).alias("o"),
    )
    sender = F.col("o.sender")
    receiver = F.when(sender == F.col("buyer"), F.col("seller")).otherwise(F.col("buyer"))
    delivery = nan_to_null(F.get(F.col("o.terms"), 1)).try_cast("int")
    return exploded.select(
        "tournament",
        "world",
        "negotiation",
        sender.alias("sender"),
        receiver.alias("receiver"),
        F.try_element_at(F.col("roster"), sender).alias("sender_type"),
        F.try_element_at(F.col("roster"), receiver).alias("receiver_type"),
        "caller",
        F.col("o.round").cast("int").alias("round"),
        F.col("o.index").cast("int").alias("index"),
        "step",
        "relative_time",
        "product",
        nan_to_null(F.get(F.col("o.terms"), 0)).try_cast("bigint").alias("quantity"),
        delivery.alias("delivery_step"),
        nan_to_null(F.get(F.col("o.terms"), 2)).alias("unit_price"),
        relative_time(delivery, F.col("n_steps")).alias("delivery_relative_time"),
        "timedout",
        "broken",
    )


def filter_outcomes(negotiations: DataFrame, broken: bool = False, timedout: bool = False) -> DataFrame:
    """Negotiations without the broken / timed-out ones, unless each is asked for."""
    pred = F.lit(True)
    if not broken:
        pred = pred & ~F.coalesce(F.col("broken"), F.lit(False))
    if not timedout:
        pred = pred & ~F.coalesce(F.col("timedout"), F.lit(False))
    return negotiations.where(pred)


TRACE_COLUMNS = (
    "tournament", "world", "negotiation", "position", "round", "sender", "quantity", "delivery_step", "unit_price",
    "total_price", "is_agreement", "min_quantity", "max_quantity", "min_unit_price", "max_unit_price",
)


def negotiation_trace(negotiations: DataFrame) -> DataFrame:
    """Each negotiation's offers round by round, ending with the agreement when one was reached.

    Rows are ordered by round, offers before the agreement, then sender; the
    order is computed inside each negotiation's row with array_sort.
    Columns: see TRACE_COLUMNS.
    """
    entries = offer_entries(F.col("offers_map"))
    offers = F.transform(
        entries,
        lambda o: F.struct(
            o["round"].alias("round"),
            F.lit(0).alias("kind"),
            o["sender"].alias("sender"),
            o["index"].alias("index"),
            nan_to_null(F.get(o["terms"], 0)).try_cast("bigint").alias("quantity"),
            nan_to_null(F.get(o["terms"], 1)).try_cast("int").alias("delivery_step"),
            nan_to_null(F.get(o["terms"], 2)).alias("unit_price"),
        ),
    )
    agreed = (
        ~F.coalesce(F.col("broken"), F.lit(False))
        & ~F.coalesce(F.col("timedout"), F.lit(False))
        & (F.col("quantity").isNotNull() | F.col("delivery_step").isNotNull() | F.col("unit_price").isNotNull())
    )
    last_round = F.coalesce(F.array_max(F.transform(entries, lambda o: o["round"])), F.lit(0))
    agreement = F.struct(
        last_round.alias("round"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("sender"),
        F.lit(None).cast("int").alias("index"),
        F.col("quantity").alias("quantity"),
        F.col("delivery_step").alias("delivery_step"),
        F.col("unit_price").alias("unit_price"),
    )
    rows = F.when(agreed, F.concat(offers, F.array(agreement))).otherwise(offers)
    ordered = F.array_sort(rows)
    exploded = negotiations.select(
        "tournament", "world", F.col("id").alias("negotiation"),
        "min_quantity", "max_quantity", "min_unit_price", "max_unit_price",
        F.posexplode(ordered).alias("pos", "r"),
    )
    return exploded.select(
        "tournament",
        "world",
        "negotiation",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.round").cast("int").alias("round"),
        F.col("r.sender").alias("sender"),
        F.col("r.quantity").alias("quantity"),
        F.col("r.delivery_step").alias("delivery_step"),
        F.col("r.unit_price").alias("unit_price"),
        (F.col("r.quantity") * F.col("r.unit_price")).alias("total_price"),
        (F.col("r.kind") == 1).alias("is_agreement"),
        "min_quantity",
        "max_quantity",
        "min_unit_price",
        "max_unit_price",
    )


LINEAGE_COLUMNS = (
    "tournament", "world", "contract", "negotiation", "sender", "round", "index", "quantity", "delivery_step",
    "unit_price",
)


def contract_lineage(contracts: DataFrame, offers: DataFrame) -> DataFrame:
    """Every contract with each offer of its negotiation; one null-offer row when there is none.

    Contracts without a negotiation id (exogenous trades, often a large share)
    bypass the join, so the null key never lands in a single skewed task.
    Columns: see LINEAGE_COLUMNS.
    """
    c = contracts.select("tournament", "world", F.col("id").alias("contract"), "negotiation")
    o = offers.select(
        "tournament", "world", "negotiation", "sender", "round", "index", "quantity", "delivery_step", "unit_price"
    )
    keyed = c.where(F.col("negotiation").isNotNull()).join(o, ["tournament", "world", "negotiation"], "left")
    unkeyed = c.where(F.col("negotiation").isNull()).select(
        "tournament", "world", "contract", "negotiation",
        *[F.lit(None).cast(t).alias(n) for n, t in (
            ("sender", "string"), ("round", "int"), ("index", "int"), ("quantity", "bigint"),
            ("delivery_step", "int"), ("unit_price", "double"),
        )],
    )
    return keyed.select(*LINEAGE_COLUMNS).unionByName(unkeyed.select(*LINEAGE_COLUMNS))


NEGOTIATION_STAT_KEYS = ("tournament", "world", "product", "seller", "buyer", "seller_type", "buyer_type", "step")


def build_negotiation_stats(negotiations: DataFrame) -> DataFrame:
    """Outcomes, rounds and agreed terms per world, product, party pair and step of the negotiations' end.

    Missing values in the keys form groups of their own, so the counts add up
    to all negotiations.  Columns: see NEGOTIATION_STAT_KEYS, then relative_time, n_total, n_agreed,
    n_broken, n_timedout, mean_rounds, agreed_quantity, agreed_unit_price, agreed_total_price.
    """
    broken, timedout = (F.coalesce(F.col(c), F.lit(False)) for c in ("broken", "timedout"))
    agreed = ~broken & ~timedout
    price = F.when(agreed, F.col("quantity") * F.col("unit_price"))
    grouped = negotiations.groupBy(*NEGOTIATION_STAT_KEYS).agg(
        F.first("relative_time").alias("relative_time"),
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(agreed).alias("n_agreed"),
        F.count_if(broken).alias("n_broken"),
        F.count_if(timedout & ~broken).alias("n_timedout"),
        F.avg("rounds").alias("mean_rounds"),
        F.coalesce(F.sum(F.when(agreed, F.col("quantity"))), F.lit(0)).alias("agreed_quantity"),
        F.coalesce(F.sum(price), F.lit(0.0)).alias("agreed_total_price"),
    )
    unit_price = F.when(F.col("agreed_quantity") == 0, 0.0).otherwise(F.try_divide("agreed_total_price", "agreed_quantity"))
    return grouped.select(
        *NEGOTIATION_STAT_KEYS, "relative_time", "n_total", "n_agreed", "n_broken", "n_timedout", "mean_rounds",
        "agreed_quantity", unit_price.alias("agreed_unit_price"), "agreed_total_price",
    )


def negotiation_concessions(negotiations: DataFrame) -> DataFrame:
    """How far each sender of each negotiation moved its price towards the other side.

    A negotiation's offers lie in its row, so nothing is shuffled. Offers
    without a price are passed over.
    Columns: tournament, world, negotiation, sender, n_offers, first_price, last_price, concession.
    """
    senders = negotiations.select(
        "tournament", "world", F.col("id").alias("negotiation"), "buyer", F.explode("offers_map").alias("sender", "offers")
    ).where(F.size("offers") > 0)
    prices = F.filter(F.transform("offers", lambda o: nan_to_null(F.get(o, 2))), lambda p: p.isNotNull())
    rows = senders.withColumn("prices", prices).withColumns(
        {"first_price": F.get("prices", 0), "last_price": F.try_element_at("prices", F.lit(-1))}
    )
    raised = F.col("last_price") - F.col("first_price")
    return rows.select(
        "tournament", "world", "negotiation", "sender", F.size("prices").cast("bigint").alias("n_offers"),
        "first_price", "last_price", F.when(F.col("sender") == F.col("buyer"), raised).otherwise(-raised).alias("concession"),
    )
