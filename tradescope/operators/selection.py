"""Selections of worlds, agents and rows, and the values a user can select from."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def default_world_names(worlds: DataFrame) -> DataFrame:
    """The default world-name selection: every world whose name ends in '_0'."""
    return worlds.where(F.col("world").endswith("_0")).select("world").distinct()


def select_worlds(
    worlds: DataFrame,
    tournaments: Sequence[str] = (),
    configs: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Worlds selected by a cascade of tournament, config and world-name lists.

    An empty tournament or config list means no restriction; an empty names
    list selects nothing; names=None selects every world name ending in '_0'.
    Columns: tournament, world, config.
    """
    rows = worlds
    if tournaments:
        rows = rows.where(F.col("tournament").isin(list(tournaments)))
    if configs:
        rows = rows.where(F.col("config").isin(list(configs)))
    if names is None:
        rows = rows.where(F.col("world").endswith("_0"))
    else:
        rows = rows.where(F.col("world").isin(list(names)))
    return rows.select("tournament", "world", "config")


def select_agents(
    agents: DataFrame,
    types: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    include_default: bool = False,
) -> DataFrame:
    """Agents selected by type, then name, without default agents unless asked for.

    None for a list means every value.  System parties are never agents.
    Columns: tournament, world, name, type (plus whatever else the input carries).
    """
    rows = agents
    if types is not None:
        rows = rows.where(F.col("type").isin(list(types)))
    if names is not None:
        rows = rows.where(F.col("name").isin(list(names)))
    if not include_default:
        rows = rows.where(~F.coalesce(F.col("is_default"), F.lit(False)))
    return rows


def restrict_to_worlds(df: DataFrame, worlds: DataFrame | None) -> DataFrame:
    """Rows of the given worlds only (a semi join on tournament and world); None keeps all."""
    if worlds is None:
        return df
    return df.join(worlds.select("tournament", "world").distinct(), ["tournament", "world"], "left_semi")


def selected_names_per_world(agents: DataFrame) -> DataFrame:
    """The selected agent names of each world as one set.  Columns: tournament, world, names.

    A world's agent list is bounded by the simulation size, not by the data.
    """
    return agents.groupBy("tournament", "world").agg(F.collect_set("name").alias("names"))


def filter_participants(
    df: DataFrame,
    agents: DataFrame,
    worlds: DataFrame | None = None,
    roles: tuple[str, str] = ("seller", "buyer"),
) -> DataFrame:
    """Rows of the selected worlds in which either party is a selected agent, each row once.

    One equi-join on the world brings the world's selected names; the OR is a
    plain predicate on that row, so no row is duplicated and no union is needed.
    """
    rows = restrict_to_worlds(df, worlds)
    names = selected_names_per_world(agents)
    joined = rows.join(names, ["tournament", "world"])
    a, b = roles
    hit = F.array_contains(F.col("names"), F.col(a)) | F.array_contains(F.col("names"), F.col(b))
    return joined.where(F.coalesce(hit, F.lit(False))).drop("names")


def filter_party(df: DataFrame, agents: DataFrame, party: str = "party") -> DataFrame:
    """Rows whose party is a selected agent of the same world (semi join on world and name)."""
    keys = agents.select("tournament", "world", F.col("name").alias(party)).distinct()
    return df.join(keys, ["tournament", "world", party], "left_semi")


def _is_range_field(field: str) -> bool:
    return field.endswith("step") or field.endswith("steps") or field.endswith("relative_time")


def clause_predicate(clause: Mapping[str, Any]) -> Column:
    """AND of one clause: ranges for step / time fields, membership for the others; null fails."""
    pred = F.lit(True)
    for field, spec in clause.items():
        col = F.col(field)
        values = list(spec)
        if not values:
            part = F.lit(False)
        elif _is_range_field(field):
            lo, hi = values
            part = col.between(lo, hi)
        else:
            part = col.isin(values)
        pred = pred & F.coalesce(part, F.lit(False))
    return pred


def filter_any(df: DataFrame, clauses: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Rows matching at least one clause, each row once (one WHERE, no union)."""
    if not clauses:
        return df.where(F.lit(False))
    pred = clause_predicate(clauses[0])
    for c in clauses[1:]:
        pred = pred | clause_predicate(c)
    return df.where(pred)


def limit_worlds(worlds: DataFrame, n: int = 10, offset: int = 0) -> DataFrame:
    """A page of the world list sorted by world name then tournament name.

    Spark plans ORDER BY + OFFSET + LIMIT as a per-partition top-(offset + n)
    followed by a merge, so only offset + n rows ever meet in one task.
    Columns: tournament, world, rank.
    """
    order = [F.col("world").cast("binary"), F.col("tournament").cast("binary")]
    page = worlds.select("tournament", "world").orderBy(*order).offset(offset).limit(n)
    return page.select(
        "tournament",
        "world",
        (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int").alias("rank"),
    )


def selection_domains(worlds: DataFrame, agents: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every selectable value with how many rows it covers.

    Columns: domain, value, n.
    """

    def domain(df: DataFrame, name: str, value: Column) -> DataFrame:
        return (
            df.select(value.cast("string").alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("domain"), "value", "n")
        )

    max_step = worlds.agg(F.max("n_steps").alias("m"))
    max_rows = (
        worlds.join(F.broadcast(max_step), F.col("n_steps") == F.col("m"))
        .groupBy("n_steps")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("max_step").alias("domain"), F.col("n_steps").cast("string").alias("value"), "n")
    )
    parts = [
        domain(worlds, "tournament", F.col("tournament")),
        domain(worlds, "config", F.col("config")),
        domain(worlds, "world", F.col("world")),
        domain(agents, "type", F.col("type")),
        domain(agents, "agent", F.col("name")),
        domain(contracts, "product", F.col("product")),
        max_rows,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
