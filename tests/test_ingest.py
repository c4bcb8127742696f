"""Compiling a small log tree built by the test: discovery, validation, stats parsing.

The tree is made up for the test: one tournament with a valid world, a world
with a truncated info.json, a world named by the assigned configs that has no
files, a moved __dir_name, a tool-output folder, and a stand-alone world whose
info.json holds a bare NaN and whose agents are called 'a' and 'a_1'.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tradescope.plans.compiler import LogCompiler
from tradescope.sources.logtables import LogTables

T = "/srv/simlogs/2026-05/run-x"
S = "/srv/simlogs/single/solo_0"
WHEN = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _tree(spark) -> LogTables:
    files = [
        (f"{T}/scores.csv", 12), (f"{T}/assigned_configs.json", 100), (f"{T}/base_configs.json", 100),
        (f"{T}/_visdata/agents.csv", 50),
        (f"{T}/cfg_0/stats.csv", 100), (f"{T}/cfg_0/info.json", 10), (f"{T}/cfg_0/agents.json", 10),
        (f"{T}/cfg_0/contracts.csv", 10), (f"{T}/cfg_0/contracts_full_info.csv", 10),
        (f"{T}/cfg_1/stats.csv", 100), (f"{T}/cfg_1/info.json", 10), (f"{T}/cfg_1/agents.json", 10),
        (f"{S}/stats.csv", 100), (f"{S}/info.json", 10), (f"{S}/agents.json", 10), (f"{S}/breaches.csv", 0),
    ]
    log_files = spark.createDataFrame(
        [(p, n, WHEN) for p, n in files], "file_path string, length bigint, modified timestamp"
    )
    assigned = [[
        {"config_id": "cfg", "__dir_name": f"/mnt/archive/simlogs/2026-05/run-x/cfg_0", "is_default": [False, True],
         "world_params": {"name": "cfg_0", "n_steps": 4}},
        {"config_id": "cfg", "__dir_name": f"{T}/cfg_1", "is_default": [False], "world_params": {"name": "cfg_1"}},
        {"config_id": "cfg", "__dir_name": f"{T}/cfg_2", "is_default": [], "world_params": {"name": "cfg_2"}},
    ]]
    base = [[{"config_id": "cfg", "n_steps": 9, "world_params": {"n_steps": 4, "name": "x"}, "agent_types": ["A"]}]]
    agents0 = {"SELLER": {"type": "sim.System"}, "p": {"type": "factorysim.x.Greedy", "input_product": 0},
               "q": {"type": "Solo"}, "BUYER": {"type": "sim.System"}}
    info0 = {"n_steps": 4, "agent_initial_balances": {"q": 7.0, "p": 5.0},
             "agent_profiles": {"p": {"costs": [[3, 2]]}, "q": {"costs": [4], "input_product": 1}},
             "is_default": [True]}
    agents_s = {"SELLER": {"type": "sim.System"}, "a": {"type": "T.A"}, "a_1": {"type": "T.B"}, "BUYER": {"type": "sim.System"}}
    docs = [
        (f"{T}/assigned_configs.json", json.dumps(assigned)),
        (f"{T}/base_configs.json", json.dumps(base)),
        (f"{T}/cfg_0/agents.json", json.dumps(agents0)),
        (f"{T}/cfg_0/info.json", json.dumps(info0)),
        (f"{T}/cfg_1/agents.json", json.dumps(agents0)),
        (f"{T}/cfg_1/info.json", '{"n_steps": 4, "agent_profiles": {"p": {"cos'),
        (f"{S}/agents.json", json.dumps(agents_s)),
        (f"{S}/info.json", '{"n_steps": 2, "agent_initial_balances": {"a": NaN, "a_1": 3.5}}'),
    ]
    json_docs = spark.createDataFrame(docs, "file_path string, body string")
    header0 = ",balance_p,score_p,balance_q,score_q,bankrupt_q,trading_price_0,unit_price_0,sold_quantity_1,productivity_mean,score_SELLER"
    lines0 = [header0, "0,10,0.5,20,nan,False,9,8,3,0.7,1", "1,11,0.6,21,2.0,True,9.5,,4,0.8,1",
              "2,12,,22,3.0,False,10,7,5,0.9,1", "2,12,,22,3.0,False,10,7,5,0.9,1"]
    header_s = ",balance_a_1,balance_a,score_a,score_a_1,n_contracts"
    lines_s = [header_s, "0,1,2,0.1,0.2,5", "1,3,4,nan,0.4,6"]
    stats = [(f"{T}/cfg_0/stats.csv", i, line) for i, line in enumerate(lines0)]
    stats += [(f"{T}/cfg_1/stats.csv", i, line) for i, line in enumerate(lines0)]
    stats += [(f"{S}/stats.csv", i, line) for i, line in enumerate(lines_s)]
    stats_lines = spark.createDataFrame(stats, "file_path string, line_no int, line string")
    contract_schema = (
        "file_path string, id string, seller string, buyer string, seller_type string, buyer_type string, "
        "delivery_time int, quantity bigint, unit_price double, signed_at int, nullified_at int, concluded_at int, "
        "executed_at int, erred_at int, dropped_at int, product_name string, n_neg_steps int, negotiation_id string, "
        "breaches string"
    )
    contracts = spark.createDataFrame(
        [
            (f"{T}/cfg_0/contracts.csv", "c1", "p", "q", "a.b.G", "S", 2, 3, 4.0, 1, -1, 1, 2, None, -1, "p1", 2, "n1", "['b1']"),
            (f"{T}/cfg_0/contracts.csv", "c1", "p", "q", "a.b.G", "S", 2, 3, 4.0, 1, -1, 1, 2, None, -1, "p1", 2, "n1", "['b1']"),
            (f"{T}/cfg_0/contracts_full_info.csv", "c9", "p", "q", "a.b.G", "S", 2, 3, 4.0, 1, -1, 1, 2, None, -1, "p1", 2, "n1", "[]"),
            (f"{T}/cfg_1/contracts.csv", "c2", "p", "q", "a.b.G", "S", 2, 3, 4.0, 1, -1, 1, 2, None, -1, "p1", 2, "n2", "[]"),
        ],
        contract_schema,
    )

    def empty(schema: str):
        return spark.createDataFrame([], schema)

    negotiation_schema = (
        "file_path string, id string, agreement string, step int, timedout boolean, broken boolean, issues string, "
        "buyer string, seller string, caller string, product int, offers string, ended_at int"
    )
    breach_schema = (
        "file_path string, id string, contract_id string, type string, perpetrator string, perpetrator_type string, "
        "victims string, step int, level double, resolved boolean"
    )
    return LogTables(log_files, json_docs, stats_lines, contracts, empty(negotiation_schema), empty(breach_schema))


@pytest.fixture(scope="module")
def compiled(spark):
    return LogCompiler(_tree(spark))


def test_discovery_skips_tool_output(compiled):
    runs = {r.path: (r.kind, r.tournament_path) for r in compiled.runs.collect()}
    assert runs == {T: ("tournament", None), f"{T}/cfg_0": ("world", T), f"{T}/cfg_1": ("world", T), S: ("world", None)}


def test_quarantine_reasons(compiled):
    got = {r.path: r.reason for r in compiled.quarantine.collect()}
    assert got == {f"{T}/cfg_1": "bad_info", f"{T}/cfg_2": "no_stats"}


def test_worlds_resolve_moved_paths(compiled):
    got = {r.world: (r.tournament, r.config, r.group, r.n_steps, r.n_agents) for r in compiled.worlds.collect()}
    assert got == {"cfg_0": ("run-x", "cfg", "cfg", 4, 2), "solo_0": ("none", "none", "none", 2, 2)}


def test_agents_profile_and_defaults(compiled):
    got = {r.name: r for r in compiled.agents.collect()}
    assert set(got) == {"p", "q", "a", "a_1"}
    p, q = got["p"], got["q"]
    # is_default pairs with the balance keys (q first); p is beyond the one flag, so unpaired.
    assert (q.is_default, p.is_default) == (True, True)
    assert (p.type, p.input_product, p.cost, p.initial_balance, p.is_builtin, p.agent_ord) == ("factorysim.Greedy", 0, 2.0, 5.0, True, 1)
    assert (q.input_product, q.cost) == (1, 4.0)
    # The final score is the last line's cell even when it is empty.
    assert p.final_score is None and q.final_score == 3.0
    assert got["a"].initial_balance is None and got["a_1"].initial_balance == 3.5
    assert got["a"].is_default is False


def test_agent_stats_match_names_exactly(compiled):
    rows = {(r.name, r.step): r for r in compiled.agent_stats.where(F.col("world") == "solo_0").collect()}
    assert (rows[("a", 0)].balance, rows[("a_1", 0)].balance) == (2.0, 1.0)
    assert rows[("a", 1)].score is None and rows[("a", 1)].final_score is None
    assert rows[("a_1", 1)].final_score == 0.4
    cfg = compiled.agent_stats.where(F.col("world") == "cfg_0")
    assert cfg.count() == 6  # two agents, three distinct steps (the repeated line counts once)


def test_products_and_world_metrics(compiled):
    products = {(r.product, r.step): r for r in compiled.product_stats.collect()}
    assert products[(0, 1)].unit_price is None and products[(0, 1)].trading_price == 9.5
    assert products[(1, 0)].sold_quantity == 3.0 and products[(1, 0)].trading_price is None
    metrics = {r.metric for r in compiled.world_stats.collect()}
    assert metrics == {"productivity_mean", "n_contracts"}


def test_contracts_prefer_the_short_log(compiled):
    rows = compiled.contracts.collect()
    assert [r.id for r in rows] == ["c1"]
    c = rows[0]
    assert (c.seller_type, c.product, c.breached_step, c.erred_step, c.dropped_step) == ("a.G", 1, 2, None, None)
    assert c.signed_relative_time == 0.25


def test_numbers_that_are_missing_as_nan(spark):
    """A bare NaN as an agent's level counts as missing, also in its profile."""
    tree = _tree(spark)
    agents = {"p": {"type": "T", "input_product": 1}, "q": {"type": "T"}}
    bodies = {
        f"{S}/agents.json": json.dumps(agents).replace('"T"}', '"T", "input_product": NaN}'),
        f"{S}/info.json": '{"n_steps": 2, "agent_profiles": {"p": {"input_product": NaN}}}',
    }
    docs = spark.createDataFrame(list(bodies.items()), "file_path string, body string")
    got = LogCompiler(tree.replace(json_docs=docs)).agents.collect()
    assert {r.name: r.input_product for r in got} == {"p": 1, "q": None}
