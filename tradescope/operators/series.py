"""Time series with confidence bands.

A report groups by (hue, x) once and summarises all its metric columns side by
side; only the finished summaries become one row per metric. So neither the
rows nor the groups in memory multiply with the number of metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.constants import BAND_LEVEL, NORMAL_Z
from tradescope.functions.resampling import MERGED_BOUNDS, PARTIAL_SUMS, merged_bounds, partial_sums

BAND_COLUMNS = ("n", "mean", "ci_lo", "ci_hi")


def band_multiplier(level: int = BAND_LEVEL, method: str = "dashboard") -> float:
    """Half-width multiplier of the band, per unit of standard error.

    The dashboard method uses 1 + level / 100 (1.95 at level 95); the normal
    method uses the two-sided normal quantile (1.96 at level 95).
    """
    if method == "dashboard":
        return 1.0 + level / 100.0
    if method == "normal":
        if level not in NORMAL_Z:
            raise ValueError(f"normal bands are defined for levels {sorted(NORMAL_Z)}")
        return NORMAL_Z[level]
    raise ValueError("method must be 'dashboard' or 'normal'")


def melt(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Long form (ids..., metric, value) of the metric columns, values as doubles (nulls kept)."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(list(ids), list(metrics), "metric", "value")


def band(
    long: DataFrame,
    group: Sequence[str],
    value: str = "value",
    level: int = BAND_LEVEL,
    method: str = "dashboard",
) -> DataFrame:
    """Per group: n non-null values, their mean and mean -/+ k x sd / sqrt(n).

    The band is null when n < 2; groups with no value are left out.
    Columns: group..., n, mean, ci_lo, ci_hi.
    """
    stats = long.groupBy(*group).agg(*_summary(value, ("n", "mean", "_sd")))
    return _bounded(stats, group, level, method)


def _summary(value: str, names: Sequence[str]) -> list[Column]:
    """Number, mean and sample deviation of a column's non-null values, under these names."""
    return [f(value).alias(name) for f, name in zip((F.count, F.avg, F.stddev_samp), names, strict=True)]


def _bounded(stats: DataFrame, group: Sequence[str], level: int, method: str) -> DataFrame:
    """Columns group..., n, mean, ci_lo, ci_hi from group..., n, mean, _sd."""
    k = band_multiplier(level, method)
    half = F.lit(k) * F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    enough = F.col("n") >= 2
    return stats.where(F.col("n") > 0).select(
        *group,
        F.col("n").cast("bigint").alias("n"),
        "mean",
        F.when(enough, F.col("mean") - half).alias("ci_lo"),
        F.when(enough, F.col("mean") + half).alias("ci_hi"),
    )


def metric_bands(
    df: DataFrame,
    group: Sequence[str],
    metrics: Sequence[str],
    level: int = BAND_LEVEL,
    method: str = "dashboard",
    small_groups: bool = False,
) -> DataFrame:
    """The band of each metric column per group.  Columns: group..., metric, n, mean, ci_lo, ci_hi.

    The running sums of a group take more room than a few rows. With
    `small_groups`, rows are therefore gathered by group first, so that a task
    holds the sums of its own groups and not of all.
    """
    values = df.select(*group, *[F.col(m).cast("double").alias(f"_{i}") for i, m in enumerate(metrics)])
    if small_groups:
        values = values.repartition(*group)
    parts = [[f"_{i}_{part}" for part in ("n", "mean", "sd")] for i in range(len(metrics))]
    stats = values.groupBy(*group).agg(*[c for i, names in enumerate(parts) for c in _summary(f"_{i}", names)])
    found = [
        F.struct(F.lit(m).alias("metric"), *[F.col(c).alias(name) for c, name in zip(names, ("n", "mean", "_sd"), strict=True)])
        for m, names in zip(metrics, parts, strict=True)
    ]
    long = stats.select(*group, F.explode(F.array(*found)).alias("_found")).select(*group, "_found.*")
    return _bounded(long, [*group, "metric"], level, method)


def series(
    df: DataFrame,
    hue: Sequence[str],
    metrics: Sequence[str],
    x: str = "relative_time",
    level: int = BAND_LEVEL,
    method: str = "dashboard",
) -> DataFrame:
    """The band of each metric per hue and x.  Columns: hue..., x, metric, n, mean, ci_lo, ci_hi."""
    return metric_bands(df, [*hue, x], metrics, level=level, method=method)


def bankruptcy_as_rate(agent_stats: DataFrame) -> DataFrame:
    """bankrupt as 1.0 / 0.0 with null counted as 0, so its mean is a bankruptcy rate."""
    return agent_stats.withColumn(
        "bankrupt", F.when(F.coalesce(F.col("bankrupt"), F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))
    )


def with_pair_labels(stats: DataFrame) -> DataFrame:
    """agent = seller->buyer and agent_type = seller_type->buyer_type (null if a part is null)."""
    return stats.withColumn("agent", F.concat("seller", F.lit("->"), "buyer")).withColumn(
        "agent_type", F.concat("seller_type", F.lit("->"), "buyer_type")
    )


def drop_inactive(stats: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """For active-only reports: a measure of an event counts only where that event happened.

    Each <event>_<measure> value becomes null on rows whose <event>_count is 0.
    """
    out = stats
    for m in metrics:
        event = m.split("_", 1)[0]
        out = out.withColumn(m, F.when(F.col(f"{event}_count") > 0, F.col(m)))
    return out


def bootstrap_band(
    values: DataFrame,
    group: Sequence[str],
    key: Sequence[str],
    value: str = "value",
    level: int = BAND_LEVEL,
    n_boot: int = 1000,
    seed: int = 7,
) -> DataFrame:
    """Percentile-bootstrap band of the mean per group (Poisson bootstrap).

    Each row is drawn a Poisson(1) number of times in every replicate, from a
    hash of (seed, replicate, row key), so the result is reproducible.  Rows
    are sorted by group and spread evenly, so a large group is shared by
    several tasks.  A task holds the replicates of a few hundred rows at a
    time and passes on one sum per replicate.
    Columns: group..., n, mean, ci_lo, ci_hi.
    """
    rows = values.where(F.col(value).isNotNull()).select(
        *group, F.col(value).cast("double").alias("_v"), F.xxhash64(*[F.col(k) for k in key]).alias("_key")
    )
    order = [*group, "_key", "_v"]
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[: len(group)])
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    parts = spread.mapInArrow(partial_sums(len(group), seed, n_boot), f"{keys}, {PARTIAL_SUMS}")
    alpha = (100.0 - level) / 200.0
    bounds = merged_bounds((alpha, 1 - alpha), group)
    merged = parts.groupBy(*group).applyInArrow(bounds, f"{keys}, {MERGED_BOUNDS}")
    mean, least, greatest = F.col("mean"), F.col("least"), F.col("greatest")
    lo = F.least(F.coalesce(F.get("bounds", F.lit(0)), mean), mean)
    hi = F.greatest(F.coalesce(F.get("bounds", F.lit(1)), mean), mean)
    return merged.select(
        *group,
        "n",
        "mean",
        F.when(least == greatest, mean).otherwise(F.greatest(lo, least)).alias("ci_lo"),
        F.when(least == greatest, mean).otherwise(F.least(hi, greatest)).alias("ci_hi"),
    )
