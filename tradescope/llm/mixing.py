"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of the word budget in proportion to its weight.
A source whose share exceeds its maximum number of epochs is clamped there and
the excess goes to the others by weight, until none is above its limit.

Documents of a source are then taken as often as its target holds the source
whole, plus a fraction: in an order seeded by the identifiers, documents get
one more repetition until the target is reached, and the last one a part. Only
one cut point per source is needed for that, so the documents themselves are
never shuffled. The cut is found on word sums of hash ranges first, and on
single rows only inside the one range that holds it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.llm.columns import SPACE, count_words, parked, whole_text

RANGES = 4096


def water_level(sources: DataFrame, budget: float) -> float:
    """Words per unit of weight at which min(limit, level x weight) adds up to the budget.

    `sources` has weight and limit. Only sums come to the driver, once for each
    round of clamping. Where the limits together fall short of the budget, all
    sources end at their limit.
    """
    level = 0.0
    while True:
        above = F.col("limit") < F.lit(level) * F.col("weight")
        held, free = sources.agg(
            F.sum(F.when(above, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))),
        ).first()
        raised = (budget - held) / free if free else level
        if raised <= level * (1 + 1e-12):
            return level
        level = raised


def _order(key: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def _plan(rows: DataFrame, weights: DataFrame, share: float, epochs: float) -> DataFrame:
    """For each source its target and the cut up to which documents get one more repetition."""
    sizes = parked(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = parked(
        sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").select(
            sizes["source"],
            "source_size",
            F.coalesce(F.col("weight").cast("double"), F.lit(1.0)).alias("weight"),
            (F.lit(float(epochs)) * F.col("source_size")).alias("limit"),
        )
    )
    budget = share * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(sources.where("weight > 0"), budget)
    targets = sources.select(
        F.col("source").alias("_source"),
        "source_size",
        F.least("limit", F.lit(level) * F.col("weight")).alias("target"),
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("long")).withColumn(
        "extra", F.round("target").cast("long") - F.col("whole") * F.col("source_size")
    )

    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    edge = ranges.join(targets, F.col("source").eqNullSafe(F.col("_source"))).where(
        "extra > start and extra <= start + words"
    )
    edge = edge.select("_source", F.col("range").alias("_range"), "start", "extra")
    inside = rows.join(edge, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
    running = Window.partitionBy("source").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        inside.withColumn("end", F.col("start") + F.sum("size").over(running))
        .where("extra > end - size and extra <= end")
        .select(
            F.col("_source").alias("_cut_source"),
            F.col("rank").alias("cut_rank"),
            F.col("key").alias("cut_key"),
            (F.col("extra") - F.col("end") + F.col("size")).alias("cut_words"),
        )
    )
    joined = targets.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").drop("_cut_source")
    return parked(joined)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    epochs: float = 2.0,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add size, source_size, target and taken (words) to every document.

    `weights` has source and weight; a source without a row there weighs 1.
    The mix holds `share` of all words. Null sources form one source, null
    texts have no words and are taken 0 times. Input columns with one of the
    four names are replaced. Rows that repeat an identifier at a source's cut
    are treated alike.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    size, rank = count_words(whole_text(text_col)), _order(F.col(id_col), seed)
    rows = parked(
        docs.select(
            F.col(source_col).alias("source"),
            F.col(id_col).alias("key"),
            size.alias("size"),
            rank.alias("rank"),
            F.shiftright(rank, 64 - RANGES.bit_length() + 1).alias("range"),
        )
    )
    plan = _plan(rows, weights, share, epochs)
    joined = docs.withColumns({"_size": size, "_rank": rank}).join(
        plan, F.col(source_col).eqNullSafe(F.col("_source")), "left"
    )
    here = F.struct(F.col("_rank"), F.col(id_col))
    cut = F.struct(F.col("cut_rank"), F.col("cut_key"))
    more = (
        F.when(F.col("cut_rank").isNull() | (here > cut), F.lit(0))
        .when(here < cut, F.col("_size"))
        .otherwise(F.least("cut_words", "_size"))
    )
    return joined.select(
        *docs.columns,
        F.col("_size").alias("size"),
        "source_size",
        "target",
        (F.col("whole") * F.col("_size") + more).cast("long").alias("taken"),
    )


def repeat_taken(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The mix itself: each document as often as it is taken, the last repetition cut to its words."""
    words = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    head = F.regexp_extract(F.col(text_col), rf"^[{SPACE}]*", 0)
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(rf"[^{SPACE}]+[{SPACE}]*"), F.lit(0))
    part = F.concat(head, F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), ""))
    times = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    repeated = mixed.where("taken > 0").withColumn("repetition", F.explode(times))
    return repeated.withColumn(text_col, F.when(words < F.col("size"), part).otherwise(F.col(text_col)))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the sources in code-point order, null last, repeating the cycle.

    One task numbers the sources; it sees one row for each of them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle)
    sources = docs.select("source").distinct()
    return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), place + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources at 150 % of the corpus."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "source", "text")
    mixed = mix(docs, cyclic_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
