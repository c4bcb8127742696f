"""Work that must not multiply with the number of tournaments, metrics or files. The rows are made up for the tests."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tradescope.constants import TRADE_METRICS
from tradescope.operators import reports as R
from tradescope.operators import series as SER
from tradescope.sources import dataset as DS


def test_each_tournament_is_written_to_few_files(spark, tmp_path):
    rows = spark.range(800).select("id", (F.col("id") % 10).cast("string").alias("tournament")).repartition(8)
    assert DS.write_dataset(spark, {"worlds": rows}, str(tmp_path / "out")) == [("worlds", 800)]
    assert len(glob.glob(f"{tmp_path}/out/worlds/tournament=*/*.parquet")) == 10


def test_bands_of_several_metrics_do_not_multiply_rows(spark, capsys):
    rows = spark.createDataFrame(
        [("a", 0.5, 1, 2.0), ("a", 0.5, 3, None), ("b", 0.5, None, None), (None, None, 4, 1.0)],
        "hue string, relative_time double, quantity long, price double",
    )
    found = SER.series(rows, ["hue"], ["quantity", "price"])
    found.explain()
    assert "Expand" not in capsys.readouterr().out
    bands = {(r.hue, r.metric): (r.relative_time, r.n, r.mean, r.ci_lo, r.ci_hi) for r in found.collect()}
    half = pytest.approx(2 - 1.95), pytest.approx(2 + 1.95)
    assert bands == {
        ("a", "quantity"): (0.5, 2, 2.0, *half),
        ("a", "price"): (0.5, 1, 2.0, None, None),
        (None, "quantity"): (None, 1, 4.0, None, None),
        (None, "price"): (None, 1, 1.0, None, None),
    }


def test_reports_compute_a_shared_table_once(spark):
    trade = ["t", "w", 1, "s", "b", "S", "B", 0, 0.0]
    columns = "tournament string, world string, product int, seller string, buyer string, seller_type string, buyer_type string"
    stats = spark.createDataFrame([tuple(trade)], f"{columns}, step int, relative_time double")
    stats = stats.select("*", *[F.lit(1).cast("double" if m.endswith("price") else "long").alias(m) for m in TRADE_METRICS])
    agents = spark.createDataFrame(
        [("t", "w", name, name.upper(), False) for name in "sb"],
        "tournament string, world string, name string, type string, is_default boolean",
    )
    asked = []

    def table(name):
        asked.append(name)
        return {"contract_stats": stats, "agents": agents}[name]

    names = ("trade_series_seller_type", "trade_series_buyer_type", "trade_series_product")
    found = R.tournament_reports(table, names=names)
    assert {(r.report, r.series) for r in found.collect()} == set(zip(names, ("S", "B", "1"), strict=True))
    assert asked.count("contract_stats") == 1
