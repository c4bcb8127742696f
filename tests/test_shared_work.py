"""Work that tables share is done once, and where it takes the least room. The world below is made up for the tests."""

from __future__ import annotations

import io
import json
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tradescope.functions.copies import without_copies
from tradescope.operators import series as SER
from tradescope.plans import jobs
from tradescope.plans.compiler import LogCompiler
from tradescope.sources.logtables import RAW_SCHEMAS, LogTables
from tradescope.streaming.store import DeltaStore


def _plan(df) -> str:
    with redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def _one_world(spark):
    """The log of one world, and a counter of contract rows read."""
    read = spark.sparkContext.accumulator(0)
    folder = "/logs/w"
    contract = dict(file_path=f"{folder}/contracts.csv", id="c", seller="a", buyer="b", seller_type="A", buyer_type="B",
                    delivery_time=1, quantity=2, unit_price=3.0, signed_at=0, product_name="p1")
    rows = {
        "log_files": [dict(file_path=f"{folder}/{f}", length=9) for f in ("stats.csv", "info.json", "agents.json", "contracts.csv")],
        "json_docs": [
            dict(file_path=f"{folder}/info.json", body='{"n_steps": 4}'),
            dict(file_path=f"{folder}/agents.json", body=json.dumps({"a": {"type": "A"}, "b": {"type": "B"}})),
        ],
        "stats_lines": [dict(file_path=f"{folder}/stats.csv", line_no=i, line=x) for i, x in enumerate((",score_a", "0,1.5"))],
        "contract_log": [contract],
    }
    tables = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in RAW_SCHEMAS.items()}

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    tables["contract_log"] = tables["contract_log"].mapInPandas(counted, RAW_SCHEMAS["contract_log"])
    return LogTables(**tables), read


def test_csv_export_reads_contracts_once_for_all_its_tables(spark, monkeypatch):
    raw, read = _one_world(spark)
    monkeypatch.setattr(jobs, "_compiler", lambda *_: LogCompiler(raw))
    rows = {r.table: r.rows for r in jobs.export_csv_tables(spark, "").collect()}
    assert (rows["contracts"], rows["contract_stats"], read.value) == (1, 2, 1)


def test_copies_are_found_with_one_sort(spark):
    log = spark.createDataFrame([("f", "1"), ("f", "1"), ("g", "1")], "file_path string, id string").withColumn("text", F.col("id"))
    found = without_copies(log)
    assert _plan(found).count("Sort [") == 1
    assert sorted(r.file_path for r in found.collect()) == ["f", "g"]


def test_upserts_are_merged_with_one_sort(spark, tmp_path):
    store = DeltaStore(spark, str(tmp_path / "table"), ["world", "id"])
    schema = "world string, id string, text string"
    store.write(spark.createDataFrame([("w", "1", "old"), ("w", "2", "kept")], schema), 0)
    merged = spark.createDataFrame([("w", "1", "new")], schema)
    store.write(merged, 1)
    found = store.read(merged.schema)
    assert _plan(found).count("Sort [") == 1
    assert sorted(map(tuple, found.collect())) == [("w", "1", "new"), ("w", "2", "kept")]


def test_sums_of_small_groups_stay_in_their_task(spark):
    rows = spark.createDataFrame([("w", 1.0), ("w", 3.0), ("v", 2.0)], "world string, v double")
    found = SER.metric_bands(rows, ["world"], ["v"], small_groups=True)
    plan = _plan(found)
    assert plan.index("Exchange") > plan.rindex("HashAggregate")
    assert {(r.world, r.n, r.mean) for r in found.collect()} == {("w", 2, 2.0), ("v", 1, 2.0)}
