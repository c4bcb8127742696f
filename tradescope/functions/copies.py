"""Rows of event logs that were written more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def without_copies(log: DataFrame) -> DataFrame:
    """One row per file and id.

    Rows move to their place first and are sorted once there, by id before
    file: ids differ in their first letters, while paths begin alike and take
    long to compare.
    """
    return log.repartition("id", "file_path").dropDuplicates(["id", "file_path"])
