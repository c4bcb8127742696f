"""Compiling to storage, loading back, and combining compiled datasets."""

from __future__ import annotations

import os
import tempfile

import pytest
from tradescope.plans.compiler import TABLES, LogCompiler
from tradescope.sources import dataset as DS


def test_csv_export_renders_nested_columns_as_json(spark, small_dir):
    compiler = LogCompiler.from_folder(spark, small_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    out = {r.table: r.rows for r in DS.export_csv_tables(spark, {"breaches": compiler.breaches}, target).collect()}
    assert out == {"breaches": compiler.breaches.count()}
    first = spark.read.option("header", True).option("escape", "\"").csv(f"{target}/breaches").first()
    assert first.victims.startswith("[")


def test_empty_tables_and_numeric_names_survive(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "compiled")
    rows = spark.createDataFrame([("007", 1)], "tournament string, x int")
    tables = {name: rows for name in DS.REQUIRED_TABLES} | {"breaches": rows.where("x > 1")}
    assert dict(DS.write_dataset(spark, tables, target)) == {name: 1 for name in DS.REQUIRED_TABLES}
    assert DS.load_dataset(spark, target, TABLES)["worlds"].first().tournament == "007"
