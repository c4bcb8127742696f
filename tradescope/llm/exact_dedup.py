"""Exact duplicates by sorting the corpus on its content.

Rows are range-partitioned on their normalised text with sampled splitters and
sorted inside each partition (Spark's sort spills to disk), so equal texts lie
next to each other. A window over the sorted rows compares neighbours in full
and keeps the smallest identifier of each run.

The splitters hold the first characters and a hash of the text, never whole
texts, so the sample that Spark brings to the driver stays small. A text that
makes up a large share of the corpus would still land in one task. Such texts
are found in a sample; their rows are spread over slices of the range and take
the group's identifier and size from a map-side combined aggregate instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.llm.columns import SPACE, whole_text

# Runs of white space that differ from one single space.
UNEVEN_SPACE = rf"[\x09-\x0D][{SPACE}]*|\x20[{SPACE}]+"
SLICES = 1024


def normalised(text: Column) -> Column:
    """The text with each run of white space turned into one space; null counts as empty."""
    return F.regexp_replace(whole_text(text), UNEVEN_SPACE, " ")


def _crowded(hashes: DataFrame, share: float = 0.01) -> list[int]:
    """Hashes of texts that would overfill a task, found in a sample.

    At most two for each shuffle partition can pass the test. The sample only
    steers how rows are spread; results never depend on it.
    """
    partitions = int(hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = hashes.sample(share, 7).groupBy("_hash").count()
    counted = counted.where("count >= 8").collect()
    total = sum(r["count"] for r in counted)
    return [r["_hash"] for r in counted if r["count"] * 2 * partitions >= total]


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add keep_id, group_size, kept and text_sha256 to every row.

    Rows with equal normalised texts form a group; the row with the smallest
    identifier is kept. Null texts equal empty ones. Null identifiers sort
    last, and of rows that repeat an identifier one is kept. Columns of the
    input that bear one of the four names are replaced. An empty table gives
    an empty result.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    text, key = F.col(text_col), F.col(id_col)
    keyed = docs.withColumn("_hash", F.xxhash64(normalised(text)))
    crowded = _crowded(keyed.select("_hash"))
    busy = F.col("_hash").isin(crowded) if crowded else F.lit(False)
    keyed = keyed.select(
        "*",
        F.left(normalised(text), F.lit(24)).alias("_head"),
        F.when(busy, F.pmod(F.xxhash64(key), F.lit(SLICES))).otherwise(0).alias("_slice"),
    )
    ranged = keyed.repartitionByRange("_head", "_hash", "_slice").withColumn("_text", normalised(text))
    run = Window.partitionBy("_head", "_hash", "_slice", "_text").orderBy(key.asc_nulls_last())
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = ranged.select(
        *docs.columns,
        F.first(key).over(whole).alias("keep_id"),
        F.count(F.lit(1)).over(whole).alias("group_size"),
        (F.row_number().over(run) == 1).alias("kept"),
        F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"),
    )
    if not crowded:
        return marked
    groups = (
        keyed.where(busy)
        .groupBy(normalised(text).alias("_text"))
        .agg(F.min(key).alias("_keep"), F.count(F.lit(1)).alias("_size"))
        .select(F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256"), "_keep", "_size")
    )
    # One row for each crowded text, of which there are at most two per partition.
    joined = marked.join(F.broadcast(groups), "text_sha256", "left")
    keep = F.when(F.col("_size").isNull(), F.col("keep_id")).otherwise(F.col("_keep"))
    return joined.select(
        *docs.columns,
        keep.alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("kept") & key.eqNullSafe(keep)).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the identifier that stays for its text, the number of copies and a digest."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
