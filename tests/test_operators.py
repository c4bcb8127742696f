"""Hand-worked cases for single operators, on rows built by the tests."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tradescope.constants import EVENTS
from tradescope.functions.columns import integral_field, json_object, python_literal_to_json, relative_time, short_type
from tradescope.functions.ranking import global_position
from tradescope.operators import contracts as C
from tradescope.operators import negotiations as N
from tradescope.operators import network as NW
from tradescope.operators import profile as P
from tradescope.operators import scores as SC
from tradescope.operators import series as SER
from tradescope.operators.dimensions import flatten_config


def _contract(spark_rows, spark, n_steps=10):
    base = {f"{e}_step": None for e in EVENTS}
    rows = []
    for r in spark_rows:
        d = {"folder": "/w", "tournament": "t", "world": "w", "id": r.get("id", "c"), "product": 1, "seller": "s",
             "buyer": "b", "seller_type": "S", "buyer_type": "B", "quantity": r["q"], "unit_price": r["p"],
             "n_steps": n_steps, **base}
        d.update({k: v for k, v in r.items() if k.endswith("_step")})
        rows.append(d)
    schema = ("folder string, tournament string, world string, id string, product int, seller string, buyer string, "
              "seller_type string, buyer_type string, quantity bigint, unit_price double, n_steps int, "
              + ", ".join(f"{e}_step int" for e in EVENTS))
    df = spark.createDataFrame(rows, schema)
    for e in EVENTS:
        df = df.withColumn(f"{e}_relative_time", relative_time(F.col(f"{e}_step"), F.col("n_steps")))
    return df


def test_quantity_weighted_price(spark):
    df = _contract([{"id": "x", "q": 2, "p": 10.0, "signed_step": 1}, {"id": "y", "q": 6, "p": 20.0, "signed_step": 1}], spark)
    row = C.build_contract_stats(df).where(F.col("step") == 1).first()
    assert (row.signed_quantity, row.signed_count, row.signed_unit_price, row.signed_total_price) == (8, 2, 17.5, 140.0)
    assert (row.delivery_quantity, row.delivery_count, row.delivery_unit_price) == (0, 0, 0.0)


def test_zero_quantity_gives_zero_count(spark):
    row = C.build_contract_stats(_contract([{"q": 0, "p": 10.0, "signed_step": 2}], spark)).first()
    assert (row.signed_quantity, row.signed_count, row.signed_unit_price, row.signed_total_price) == (0, 0, 0.0, 0.0)


def test_delivery_at_world_end_has_relative_time_but_no_stats_row(spark):
    df = _contract([{"q": 3, "p": 5.0, "delivery_step": 4}], spark, n_steps=4)
    assert df.first().delivery_relative_time == 1.0
    assert C.build_contract_stats(df).count() == 0


def test_rollup_conserves_value(spark):
    df = _contract([{"id": "x", "q": 2, "p": 10.0, "signed_step": 1}, {"id": "y", "q": 6, "p": 20.0, "signed_step": 1}], spark)
    stats = C.build_contract_stats(df)
    rolled = C.rollup_by_party(stats, "seller")
    a = stats.agg(F.sum("signed_total_price"), F.sum("signed_quantity")).first()
    b = rolled.agg(F.sum("signed_total_price"), F.sum("signed_quantity")).first()
    assert tuple(a) == tuple(b)


def test_edge_mean_price_is_unweighted(spark):
    df = _contract([{"id": "x", "q": 2, "p": 10.0, "signed_step": 1}, {"id": "y", "q": 6, "p": 20.0, "signed_step": 1}], spark)
    e = NW.trade_edges(df).first()
    assert (e.total_price, e.quantity, e.n, e.unit_price, e.width) == (140.0, 8, 2, 15.0, 1.0)


def test_band_counts_non_null_values(spark):
    df = spark.createDataFrame([("h", 0.5, 1.0), ("h", 0.5, 3.0), ("h", 0.5, None), ("g", 0.5, 5.0)],
                               "hue string, relative_time double, value double")
    out = {r.hue: r for r in SER.band(df, ["hue", "relative_time"]).collect()}
    assert out["h"].n == 2 and out["h"].mean == 2.0
    assert out["h"].ci_lo == pytest.approx(0.05) and out["h"].ci_hi == pytest.approx(3.95)
    assert out["g"].n == 1 and out["g"].ci_lo is None and out["g"].ci_hi is None


def test_normal_band_uses_normal_quantile():
    assert SER.band_multiplier(95, "normal") == pytest.approx(1.96, abs=1e-3)
    assert SER.band_multiplier(95) == pytest.approx(1.95)


def _agents(spark, rows):
    schema = ("tournament string, world string, name string, type string, agent_ord int, input_product int, "
              "cost double, final_score double, is_default boolean")
    return spark.createDataFrame(rows, schema)


def test_score_quartiles_interpolate(spark):
    agents = _agents(spark, [("t", "w", f"a{i}", "T", i, 0, 1.0, s, False) for i, s in enumerate([1.0, 2.0, 4.0, 10.0])])
    r = SC.score_factors(agents).first()
    assert (r.mean, r.q25, r.median, r.q75) == (4.25, 1.75, 3.0, 5.5)
    box = SC.box_summary(agents).first()
    assert (box.q1, box.q3, box.whisker_lo, box.whisker_hi, box.n_outliers) == (1.75, 5.5, 1.0, 10.0, 0)


def test_head_to_head_uses_last_scoring_agent(spark):
    agents = _agents(spark, [
        ("t", "w1", "a0", "A", 0, 0, 1.0, 1.0, False), ("t", "w1", "a1", "A", 1, 0, 1.0, 3.0, False),
        ("t", "w1", "b0", "B", 2, 0, 1.0, 2.0, False),
        ("t", "w2", "a0", "A", 0, 0, 1.0, 5.0, False), ("t", "w2", "b0", "B", 1, 0, 1.0, 4.0, False),
    ])
    out = {(r.agent, r.opponent): (r.score_sum, r.n) for r in SC.head_to_head(agents, per_level=False).collect()}
    assert out == {("A", "B"): (8.0, 2), ("B", "A"): (8.0, 3)}


def test_score_totals_skip_null_scores(spark):
    agents = _agents(spark, [("t", "w", "a", "A", 0, 1, 1.0, None, False), ("t", "w", "b", "A", 1, 1, 1.0, 2.0, False)])
    r = SC.score_totals(agents).first()
    assert (r.label, r.score_sum, r.n) == ("A@1", 2.0, 1)


def test_offers_explode_in_key_order(spark):
    negs = spark.createDataFrame(
        [Row(tournament="t", world="w", id="n1", buyer="b@1", seller="a@0", caller="b@1", step=3, relative_time=0.3,
             product=1, timedout=False, broken=False, n_steps=10,
             offers="{'b@1': [(5, 2, 9), None], 'a@0': [(3, 2, 11)]}")]
    ).withColumn("roster", F.create_map(F.lit("b@1"), F.lit("X"), F.lit("a@0"), F.lit("Y")))
    negs = negs.withColumn("offers_map", F.from_json(python_literal_to_json(F.col("offers")), "map<string,array<array<double>>>"))
    got = [(r.sender, r.receiver, r["round"], r["index"], r.quantity) for r in N.build_offers(negs).orderBy("index").collect()]
    assert got == [("b@1", "a@0", 0, 0, 5), ("b@1", "a@0", 1, 1, None), ("a@0", "b@1", 0, 2, 3)]


def test_literal_rewrite_leaves_quoted_text_alone(spark):
    # Made-up names that contain literal tokens, to check that only unquoted text is rewritten.
    df = spark.createDataFrame([("{'x(None)': [(1, 2, 3)], 'True': [None]}",)], ["offers"])
    m = df.select(F.from_json(python_literal_to_json(F.col("offers")), "map<string,array<array<double>>>").alias("m")).first().m
    assert list(m.keys()) == ["x(None)", "True"] and m["x(None)"] == [[1.0, 2.0, 3.0]] and m["True"] == [None]


def test_agreement_terms(spark):
    df = spark.createDataFrame([("(3, 2, 11)",), ("None",), ("NONE",), ("",), (None,), ("(4, -1, 7.5)",)], ["a"])
    got = [r.t for r in df.select(N.agreement_terms(F.col("a")).alias("t")).collect()]
    assert got == [[3.0, 2.0, 11.0], None, None, None, None, [4.0, -1.0, 7.5]]


def test_type_names_are_shortened(spark):
    df = spark.createDataFrame([("a.b.C",), ("X",), ("a.C",), (None,)], ["t"])
    assert [r.s for r in df.select(short_type(F.col("t")).alias("s")).collect()] == ["a.C", "X", "a.C", None]


def test_config_flattening_lets_later_keys_win(spark):
    df = spark.createDataFrame([('{"x": 1, "world_params": {"x": 2, "name": "w"}, "config_id": "c"}',)], ["body"])
    flat = df.select(flatten_config(F.from_json("body", "map<string,string>")).alias("f")).first().f
    assert flat == {"x": "2", "config_id": "c"}


def test_constant_columns_are_dropped(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, None, 6)], "u int, v int, w int")
    assert P.drop_constant_columns(df).columns == ["v", "w"]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    h = {r.bin: r.n for r in P.histogram(df, "x", bins=5).collect()}
    assert h == {1: 1, 2: 0, 3: 1, 4: 0, 5: 1}
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert {r.bin: r.n for r in P.histogram(same, "x", bins=3).collect()} == {1: 2, 2: 0, 3: 0}


def test_bootstrap_is_reproducible_and_bounded(spark):
    rows = [("g", 0.0, float(v), i) for i, v in enumerate([1, 2, 3, 4, 50] * 8)] + [("h", 0.0, 7.0, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, x double, value double, k int")
    a = {r.g: r for r in SER.bootstrap_band(df, ["g", "x"], ["g", "k"], n_boot=200, seed=3).collect()}
    b = {r.g: r for r in SER.bootstrap_band(df, ["g", "x"], ["g", "k"], n_boot=200, seed=3).collect()}
    assert a == b
    assert 1.0 <= a["g"].ci_lo <= a["g"].mean <= a["g"].ci_hi <= 50.0
    assert a["h"].ci_lo == a["h"].ci_hi == a["h"].mean == 7.0


def test_bootstrap_sums_replicates_in_few_rows(spark, capsys):
    rows = [(g, 0.5, float(v * v % 97), v) for g in ("a", None) for v in range(600)]
    df = spark.createDataFrame(rows, "g string, x double, value double, k int").repartition(5)
    found = SER.bootstrap_band(df, ["g", "x"], ["k"], n_boot=1000, seed=3)
    found.explain()
    assert "Generate" not in capsys.readouterr().out
    # The same draws, with a row for every value and replicate.
    drawn = df.where("g = 'a'").crossJoin(spark.range(1, 1001).select(F.col("id").cast("int").alias("b")))
    u = F.pmod(F.xxhash64(F.lit(3), "b", F.xxhash64("k")), F.lit(1 << 53)) / float(1 << 53)
    total, term, times = 0.0, math.exp(-1.0), F.lit(0)
    for k in range(10):
        total, term = total + term, term / (k + 1)
        times += (u >= total).cast("int")
    means = drawn.withColumn("w", times).groupBy("b").agg((F.sum(F.col("w") * F.col("value")) / F.sum("w")).alias("m"))
    lo, hi = means.agg(F.percentile("m", F.array(F.lit(0.025), F.lit(0.975)))).first()[0]
    mean = sum(r[2] for r in rows) / len(rows)
    bands = {r.g: (r.x, r.n, r.mean, r.ci_lo, r.ci_hi) for r in found.collect()}
    assert bands == {g: (0.5, 600, pytest.approx(mean), pytest.approx(lo), pytest.approx(hi)) for g in ("a", None)}


def test_global_position_orders_all_rows(spark):
    df = spark.range(0, 500).select(((F.col("id") * 7919) % 500).alias("k")).repartition(7)
    got = global_position(df, [F.col("k")], "pos").orderBy("k").collect()
    assert [r.pos for r in got] == list(range(1, 501))


def test_filter_any_matches_each_row_once(spark):
    from tradescope.operators.selection import filter_any

    df = spark.createDataFrame([("A", 1, True), ("A", 20, False), ("B", 3, None)], "type string, step int, bankrupt boolean")
    out = filter_any(df, [{"type": ["A"], "step": [0, 9]}, {"bankrupt": [True]}, {"type": []}])
    assert [tuple(r) for r in out.collect()] == [("A", 1, True)]


def test_pair_ledger_puts_unsigned_last(spark):
    df = _contract([{"id": "a", "q": 1, "p": 1.0, "signed_step": None, "delivery_step": 1},
                    {"id": "b", "q": 1, "p": 1.0, "signed_step": 3, "delivery_step": 5},
                    {"id": "c", "q": 1, "p": 1.0, "signed_step": 3, "delivery_step": 4}], spark)
    got = [r.id for r in NW.pair_ledger(df).orderBy("position").collect()]
    assert got == ["c", "b", "a"]


def test_empty_lists_match_nothing(spark):
    from tradescope.operators.selection import filter_any

    df = spark.createDataFrame([(1, "a"), (5, "b")], "step int, type string")
    assert filter_any(df, [{"step": []}]).count() == filter_any(df, [{"type": []}]).count() == 0
    assert filter_any(df, [{"step": (0, 2)}, {"type": []}]).count() == 1


def test_json_objects_are_told_from_other_text(spark):
    # Made-up documents, some of them damaged on purpose.
    good = ['{"n_steps": 4}', '{"x": [NaN, NaN], "n_steps": 4}', '{"x": 1, "x": 2, "n_steps": 4}', '{"a": -Infinity, "n_steps": 4.0}']
    bad = ['{"n_steps": 4},"x":{}', '{"n_steps": 4} xx', '{"n_steps": 4}, {}', '{"n_steps": 4', "[4]", "null", ""]
    df = spark.createDataFrame([(b, b in good) for b in good + bad], "body string, good boolean")
    parsed = df.select("good", json_object(F.col("body")).isNotNull().alias("valid"), integral_field(F.col("body"), "n_steps").alias("n"))
    for row in parsed.collect():
        assert row.valid == row.good and (row.n == 4 or not row.good)
    odd = spark.createDataFrame([('{"n_steps": "4"}',), ('{"n_steps": 4.5}',), ('{"n_steps": 1e300}',), ("{}",)], ["body"])
    assert [r.n for r in odd.select(integral_field(F.col("body"), "n_steps").alias("n")).collect()] == [None] * 4


def test_literals_with_quotes_in_names(spark):
    # Made-up names as Python prints them: with an apostrophe, with both quotes, and with an escaped character.
    offers = {"O'x": [(1, 2, 3.0)], "a'\"b": [(4, 5, 6.0), None], "c\x07(d)": [], "e\\\\x41": None}
    df = spark.createDataFrame([(repr(offers),)], ["offers"])
    m = df.select(F.from_json(python_literal_to_json(F.col("offers")), "map<string,array<array<double>>>").alias("m")).first().m
    assert m == {"O'x": [[1.0, 2.0, 3.0]], "a'\"b": [[4.0, 5.0, 6.0], None], "c\x07(d)": [], "e\\\\x41": None}


def test_terms_that_are_no_numbers_are_null(spark):
    df = spark.createDataFrame([("(3, nan, 4)",)], ["a"])
    assert df.select(N.agreement_terms(F.col("a")).alias("t")).first().t == [3.0, None, 4.0]


def test_configs_flatten_at_any_depth(spark):
    body = {"deep": 1}
    for level in range(6):
        body = {"info": body, f"k{level}": level, "name": "dropped"}
    df = spark.createDataFrame([(json.dumps(body),)], ["body"])
    flat = df.select(flatten_config(F.from_json("body", "map<string,string>")).alias("f")).first().f
    assert flat == {"deep": "1"} | {f"k{level}": str(level) for level in range(6)}


def test_global_position_of_many_rows(spark):
    df = spark.range(0, 3_000_000, numPartitions=8).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("payload"))
    got = global_position(df, [F.col("k")], "pos").agg(F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(got) == (3_000_000, 1, 3_000_000)


def test_default_question_counts_a_contract_once(spark):
    from tradescope.plans.jobs import EXPLORE_QUERY
    from tradescope.sources.dataset import sql_explore

    contracts = spark.sql("SELECT 't' tournament, 'w' world, 1 product, 'c' id, 2 quantity, 3.0D unit_price")
    breaches = spark.sql("SELECT 't' tournament, 'w' world, 'c' contract, explode(array('b1', 'b2', 'b2')) id")
    row = sql_explore(spark, {"contracts": contracts, "breaches": breaches}, EXPLORE_QUERY).first()
    assert (row.n_contracts, row.quantity, row.value, row.n_breaches) == (1, 2, 6.0, 2)
