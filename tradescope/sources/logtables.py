"""The raw log tree as a job receives it.

A log tree is given as six tables, each row carrying the ``file_path`` of the
file it came from:

* ``log_files`` -- the listing of the tree (path, length, modification time);
* ``json_docs`` -- the text of every JSON document;
* ``stats_lines`` -- the lines of every world's ``stats.csv``;
* ``contract_log``, ``negotiation_log``, ``breach_log`` -- the rows of the
  event CSV files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("log_files", "json_docs", "stats_lines", "contract_log", "negotiation_log", "breach_log")

# Declared schemas of the raw tables, so reads need no schema inference.
RAW_SCHEMAS = {
    "log_files": "file_path string, length bigint, modified timestamp",
    "json_docs": "file_path string, body string",
    "stats_lines": "file_path string, line_no int, line string",
    "contract_log": (
        "file_path string, id string, seller string, buyer string, seller_type string, buyer_type string, "
        "delivery_time int, quantity bigint, unit_price double, signed_at int, nullified_at int, concluded_at int, "
        "executed_at int, erred_at int, dropped_at int, product_name string, n_neg_steps int, "
        "negotiation_id string, breaches string"
    ),
    "negotiation_log": (
        "file_path string, id string, agreement string, step int, timedout boolean, broken boolean, issues string, "
        "buyer string, seller string, caller string, product int, offers string, ended_at int"
    ),
    "breach_log": (
        "file_path string, id string, contract_id string, type string, perpetrator string, perpetrator_type string, "
        "victims string, step int, level double, resolved boolean"
    ),
}


@dataclass(frozen=True)
class LogTables:
    """The six raw tables of one log tree."""

    log_files: DataFrame
    json_docs: DataFrame
    stats_lines: DataFrame
    contract_log: DataFrame
    negotiation_log: DataFrame
    breach_log: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> LogTables:
        """Read the tables stored as ``<folder>/<table>.parquet``."""
        return cls(**{name: spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(folder, name)) for name in RAW_TABLES})

    def replace(self, **tables: DataFrame) -> LogTables:
        """A copy with some tables swapped, for example a stream for one of them."""
        current = {name: getattr(self, name) for name in RAW_TABLES}
        current.update(tables)
        return LogTables(**current)


def raw_path(folder: str, table: str) -> str:
    """Location of one raw table under a folder."""
    return f"{folder}/{table}.parquet"
