"""Reports of selections, exact quantiles, positions in groups and dataset checks, on rows built by the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tradescope.constants import AGENT_NUMERIC_METRICS, PRODUCT_METRICS, TRADE_METRICS
from tradescope.functions.order_statistics import exact_quantiles
from tradescope.functions.ranking import position_in_group
from tradescope.operators.integrity import check_dataset
from tradescope.operators.reports import Selection, report, tournament_reports


def _rows(spark, schema, rows, fill=()):
    names = [c.split()[0] for c in schema.split(", ")]
    wide = ", ".join([schema, *(f"{name} {kind}" for name, kind in fill)])
    return spark.createDataFrame([dict(zip(names, r, strict=True)) | {n: 0 if k == "bigint" else 0.0 for n, k in fill} for r in rows], wide)


@pytest.fixture(scope="module")
def tables(spark):
    """Two tournaments; 's' sells to 'b' in each, and 'd' is a default agent."""
    agents = [(t, w, n, k, n == "d") for t, w in (("t1", "w1"), ("t2", "w2")) for n, k in (("s", "S"), ("b", "B"), ("d", "D"))]
    trades = [
        ("t1", "w1", 1, "s", "b", "S", "B", 0, 0.0, 4, 1), ("t1", "w1", 1, "s", "b", "S", "B", 1, 0.5, 6, 1),
        ("t1", "w1", 2, "s", "d", "S", "D", 0, 0.0, 10, 1), ("t2", "w2", 1, "d", "d", "D", "D", 0, 0.0, 50, 1),
        ("t2", "w2", 1, "s", "b", "S", "B", 0, 0.0, 0, 0),
    ]
    measures = [(m, "double") for m in TRADE_METRICS if m not in ("signed_quantity", "signed_count")]
    trade_schema = (
        "tournament string, world string, product int, seller string, buyer string, seller_type string, buyer_type string, "
        "step int, relative_time double, signed_quantity bigint, signed_count bigint"
    )
    stats = [("t1", "w1", "s", "S", 0, 0.0, True), ("t1", "w1", "b", "B", 0, 0.0, None), ("t1", "w1", "d", "D", 0, 0.0, True)]
    found = {
        "agents": _rows(spark, "tournament string, world string, name string, type string, is_default boolean", agents),
        "contract_stats": _rows(spark, trade_schema, trades, measures),
        "agent_stats": _rows(
            spark, "tournament string, world string, name string, type string, step int, relative_time double, bankrupt boolean",
            stats, [(m, "double") for m in AGENT_NUMERIC_METRICS],
        ),
        "product_stats": _rows(
            spark, "tournament string, world string, product int, step int, relative_time double",
            [("t1", "w1", 1, 0, 0.0), ("t2", "w2", 1, 0, 0.0)], [(m, "double") for m in PRODUCT_METRICS],
        ),
        "world_stats": _rows(
            spark, "tournament string, world string, step int, relative_time double, metric string, value double",
            [("t1", "w1", 0, 0.0, "m", 3.0), ("t1", "w1", 0, 0.0, "other", 4.0)],
        ),
    }
    return found.__getitem__


def _means(df, *keys):
    return {tuple(r[k] for k in keys): r["mean"] for r in df.collect()}


def test_products_and_steps_restrict_trades(tables):
    chosen = Selection(metrics=["signed_quantity"], products=[1], worlds=["w1"], x="step")
    assert _means(report(tables, "trade_series_product", chosen), "product", "step") == {(1, 0): 4.0, (1, 1): 6.0}
    late = Selection(metrics=["signed_quantity"], worlds=["w1"], steps=(1, 9))
    assert _means(report(tables, "trade_series_product", late), "product", "relative_time") == {(1, 0.5): 6.0}


def test_default_agents_count_only_when_asked_for(tables):
    chosen = Selection(metrics=["signed_quantity"])
    assert set(_means(report(tables, "trade_series_buyer_type", chosen), "buyer_type")) == {("B",)}
    everyone = Selection(metrics=["signed_quantity"], include_default=True)
    assert set(_means(report(tables, "trade_series_buyer_type", everyone), "buyer_type")) == {("B",), ("D",)}


def test_types_restrict_agents_and_either_party_of_a_trade(tables):
    sellers = Selection(types=["S"], metrics=["bankrupt", "signed_quantity"])
    assert _means(report(tables, "agent_type_series", sellers), "type", "metric") == {("S", "bankrupt"): 1.0}
    assert _means(report(tables, "trade_series_product", sellers), "product", "relative_time") == {
        (1, 0.0): 2.0, (1, 0.5): 6.0, (2, 0.0): 10.0
    }


def test_active_only_drops_measures_of_events_that_did_not_happen(tables):
    chosen = Selection(metrics=["signed_quantity"], products=[1], times=(0.0, 0.0), active_only=True)
    assert _means(report(tables, "trade_series_product", chosen), "product") == {(1,): 4.0}


def test_reports_of_tournaments_do_not_mix_them(tables):
    chosen = Selection(metrics=["signed_quantity", "m"])
    got = _means(tournament_reports(tables, chosen), "tournament", "report", "series", "x")
    assert got == {
        ("t1", "world_series", "w1", 0.0): 3.0,
        ("t1", "trade_series_seller_type", "S", 0.0): 7.0,
        ("t1", "trade_series_seller_type", "S", 0.5): 6.0,
        ("t2", "trade_series_seller_type", "S", 0.0): 0.0,
        ("t1", "trade_series_buyer_type", "B", 0.0): 4.0,
        ("t1", "trade_series_buyer_type", "B", 0.5): 6.0,
        ("t2", "trade_series_buyer_type", "B", 0.0): 0.0,
        ("t1", "trade_series_product", "1", 0.0): 4.0,
        ("t1", "trade_series_product", "1", 0.5): 6.0,
        ("t1", "trade_series_product", "2", 0.0): 10.0,
        ("t2", "trade_series_product", "1", 0.0): 0.0,
    }


def test_quantiles_equal_those_of_sorted_values(spark):
    rng = np.random.default_rng(3)
    groups = {"large": rng.normal(size=5000).round(2), "one": np.array([7.0]), None: np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("empty", None), ("one", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", [0.0, 0.1, 0.5, 0.75, 1.0])
    got = {r.g: r.quantiles for r in found.collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, [0.0, 0.1, 0.5, 0.75, 1.0]))


def test_a_large_group_is_numbered_in_several_tasks(spark):
    rows = spark.range(20000).selectExpr("'g' as g", "id * 7919 % 20000 as v").union(spark.sql("select 'h', 5L"))
    numbered = position_in_group(rows, ["g"], ["v"])
    assert numbered.where("g = 'g' and position <> v + 1").count() == 0
    assert numbered.where("g = 'h'").first().position == 1


def test_each_check_finds_its_fault(spark):
    world = "tournament string, world string, "
    agents = spark.createDataFrame([("t", "w", "a", 1.0), ("t", "w", "b", None)], world + "name string, final_score double")
    contracts = spark.createDataFrame(
        [
            ("t", "w", "c1", "SELLER", "a", None, 1, 2, 3.0, None),
            ("t", "w", "c2", "a", "stranger", "n1", 1, 2, 3.0, 4),
            ("t", "w", "c3", "a", "b", "n2", 1, None, 3.0, 4),
            ("t", "w", "c4", "a", "b", "gone", 1, 2, 3.0, None),
            ("t", "quiet", "c5", "SELLER", "BUYER", "gone", 1, 2, 3.0, 4),
        ],
        world + "id string, seller string, buyer string, negotiation string, quantity bigint, delivery_step int, "
        "unit_price double, breached_step int",
    )
    negotiations = spark.createDataFrame(
        [("t", "w", "n1", 1, 2, 9.0), ("t", "w", "n2", 1, None, 3.0)],
        world + "id string, quantity bigint, delivery_step int, unit_price double",
    )
    breaches = spark.createDataFrame([("t", "w", "x", "c2"), ("t", "w", "y", "none")], world + "id string, contract string")
    got = {r.check: (r.checked, r.failed, r.worlds) for r in check_dataset(agents, contracts, negotiations, breaches).collect()}
    assert got == {
        "final_score": (2, 1, 1), "contract_party": (5, 1, 1), "contract_negotiation": (3, 1, 1), "agreed_terms": (2, 1, 1),
        "breach_contract": (2, 1, 1), "contract_breach": (2, 1, 1),
    }
    nothing = check_dataset(agents.limit(0), contracts.limit(0), negotiations.limit(0), breaches.limit(0)).collect()
    assert [(r.checked, r.failed, r.worlds) for r in nothing] == [(0, 0, 0)] * 6
