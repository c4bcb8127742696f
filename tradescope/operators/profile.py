"""Table views and profiles: reading order, constant columns, histograms, per-world overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# Leading and trailing columns of a dashboard table view.
VIEW_FIRST = ("id", "name", "seller", "buyer", "total_price", "unit_price", "quantity", "delivery_step",
              "seller_type", "buyer_type")
VIEW_LAST = ("world", "config", "group", "tournament")


def table_view(df: DataFrame) -> DataFrame:
    """Columns in reading order: the leading ones, the rest alphabetically, then the lineage ones."""
    cols = df.columns
    first = [c for c in VIEW_FIRST if c in cols]
    last = [c for c in VIEW_LAST if c in cols]
    middle = sorted(c for c in cols if c not in first and c not in last)
    return df.select(*first, *middle, *last)


def contract_table_view(contracts: DataFrame, worlds: DataFrame) -> DataFrame:
    """The contracts table as the dashboard shows it, with total price and config / group."""
    lineage = worlds.select("tournament", "world", "config", "group")
    rows = contracts.join(lineage, ["tournament", "world"], "left").withColumn(
        "total_price", F.col("quantity") * F.col("unit_price")
    )
    return table_view(rows)


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """The view without columns of fewer than two distinct values (null counts as a value).

    One aggregation computes min, max, non-null count and row count of every
    column; the single result row decides which columns stay.
    """
    comparable = {}
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            col = F.to_json(col)
        comparable[field.name] = col
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (name, col) in enumerate(comparable.items()):
        aggs += [F.min(col).alias(f"_mn{i}"), F.max(col).alias(f"_mx{i}"), F.count(col).alias(f"_n{i}")]
    summary = df.agg(*aggs).first()
    keep = []
    for i, name in enumerate(comparable):
        rows, non_null = summary["_rows"], summary[f"_n{i}"]
        distinct_values = (summary[f"_mn{i}"] != summary[f"_mx{i}"]) if non_null else False
        has_null_and_value = 0 < non_null < rows
        if distinct_values or has_null_and_value:
            keep.append(name)
    return df.select(*[F.col(f"`{c}`") for c in keep])


def histogram(df: DataFrame, column: str, bins: int = 20, by: str | None = None) -> DataFrame:
    """Equal-width histogram of a column, empty bins included.

    lo and hi are the least and greatest non-null values; the greatest value
    falls in the last bin and every value in bin 1 if all are equal.  With `by`,
    one histogram per group on the shared bins.  Columns: [by,] bin, bin_lo, bin_hi, n.
    """
    values = df.where(F.col(column).isNotNull()).select(
        *([F.col(by).alias("_g")] if by else []), F.col(column).cast("double").alias("_v")
    )
    bounds = values.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).where(F.col("_lo").isNotNull())
    bounds = bounds.withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # bounds is a single row, so this broadcast has a fixed size.
    binned = values.withColumn("_k", F.lit(0)).join(F.broadcast(bounds.withColumn("_k", F.lit(0))), "_k")
    bin_no = F.when(F.col("_width") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_width")) + 1, F.lit(bins))
    ).cast("int")
    counts = binned.groupBy(*(["_g"] if by else []), bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select("_lo", "_width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    if by:
        groups = values.select("_g").distinct()
        grid = grid.withColumn("_k", F.lit(0)).join(groups.withColumn("_k", F.lit(0)), "_k").drop("_k")
    keys = ["bin"] + (["_g"] if by else [])
    out = grid.join(counts, keys, "left").select(
        *([F.col("_g").alias(by)] if by else []),
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * F.col("_width")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    return out


def negotiation_outcome(negotiations: DataFrame) -> DataFrame:
    """outcome = 'broken' if broken, else 'timedout' if timed out, else 'agreed'."""
    return negotiations.withColumn(
        "outcome",
        F.when(F.coalesce(F.col("broken"), F.lit(False)), F.lit("broken"))
        .when(F.coalesce(F.col("timedout"), F.lit(False)), F.lit("timedout"))
        .otherwise(F.lit("agreed")),
    )
