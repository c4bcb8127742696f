"""Dimension tables built from the JSON documents of a log tree.

tournaments, config groups, configs, worlds (with the quarantine of worlds
that cannot be compiled) and agents.  The world is always a column, never a
loop variable, so the job count does not depend on how many worlds there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.constants import (
    BUILTIN_PREFIX,
    DEFAULT_PATH_MAP,
    IGNORED_CONFIG_KEYS,
    NESTED_CONFIG_KEYS,
    SYSTEM_AGENTS,
)
from tradescope.functions.columns import (
    integral_field,
    json_object,
    last_segment,
    least_number,
    nan_to_null,
    parent_folder,
    short_type,
)
from tradescope.functions.ranking import global_position
from tradescope.operators.runs import assigned_worlds, documents, folder_flags, tournament_folders

# The parts of agents.json and info.json that the agents table reads.
AGENT_ENTRY_SCHEMA = "map<string,struct<type:string,input_product:double>>"
INFO_SCHEMA = (
    "struct<agent_initial_balances:map<string,double>,"
    "agent_profiles:map<string,struct<costs:string,input_product:double>>,"
    "is_default:array<boolean>>"
)

# Quarantine reasons, in the order they are tested.
REASONS = ("no_stats", "no_info", "bad_info", "no_agents", "bad_agents")


def build_tournaments(runs: DataFrame) -> DataFrame:
    """One row per tournament folder, plus a 'none' placeholder when stand-alone worlds exist.

    id is the 1-based rank of the folder path in byte order, as text.
    Columns: id, path, name.
    """
    folders = runs.where(F.col("kind") == "tournament").select(
        F.col("path"), last_segment(F.col("path")).alias("name")
    )
    ranked = global_position(folders, [F.col("path").cast("binary")], "rank").select(
        F.col("rank").cast("string").alias("id"), "path", "name"
    )
    standalone = (
        runs.where((F.col("kind") == "world") & F.col("tournament_path").isNull())
        .select(F.lit("none").alias("id"), F.lit(None).cast("string").alias("path"), F.lit("none").alias("name"))
        .limit(1)
    )
    return ranked.unionByName(standalone)


def _config_groups_exploded(runs: DataFrame, json_docs: DataFrame) -> DataFrame:
    """base_configs.json exploded to one row per config.  Columns: tournament, gpos, group, cpos, config."""
    docs = documents(json_docs, "base_configs.json").join(tournament_folders(runs), "folder")
    groups = docs.select(
        "tournament",
        F.posexplode(F.from_json("body", "array<array<map<string,string>>>")).alias("gpos", "members"),
    ).withColumn(
        "group", F.array_join(F.transform("members", lambda c: F.try_element_at(c, F.lit("config_id"))), ":")
    )
    return groups.select("tournament", "gpos", "group", F.posexplode("members").alias("cpos", "config"))


def build_config_groups(runs: DataFrame, json_docs: DataFrame) -> DataFrame:
    """Config groups per tournament; a group id is its member config ids joined by ':'.

    Columns: tournament, id.
    """
    docs = documents(json_docs, "base_configs.json").join(tournament_folders(runs), "folder")
    groups = docs.select(
        "tournament", F.explode(F.from_json("body", "array<array<map<string,string>>>")).alias("members")
    )
    return groups.select(
        "tournament",
        F.array_join(F.transform("members", lambda c: F.try_element_at(c, F.lit("config_id"))), ":").alias("id"),
    ).distinct()


def _kept(entries: Column) -> Column:
    """Config entries without the ignored keys."""
    return F.filter(entries, lambda e: ~e["key"].isin(*IGNORED_CONFIG_KEYS))


def _hoisted(entries: Column) -> Column:
    """Config entries with each nested parameter object replaced by its own entries, one level deep."""

    def expand(e: Column) -> Column:
        leaf = F.array(e)
        inner = F.map_entries(F.from_json(e["value"], "map<string,string>"))
        return F.when(e["key"].isin(*NESTED_CONFIG_KEYS), F.coalesce(inner, F.filter(leaf, lambda _: F.lit(False)))).otherwise(leaf)

    return F.flatten(F.transform(_kept(entries), expand))


def flatten_config(config: Column) -> Column:
    """A config object flattened: nested parameter keys merged without prefix, later keys winning.

    Objects may nest to any depth; it is at most the number of times that the
    text names a nested key.  Returns map<string,string> whose values are the
    JSON text of the values.
    """
    levels = F.regexp_count(F.to_json(config), F.lit("|".join(NESTED_CONFIG_KEYS)))
    entries = _kept(F.aggregate(F.array_repeat(F.lit(0), levels), F.map_entries(config), lambda found, _: _hoisted(found)))
    keys = F.transform(entries, lambda e: e["key"])
    last_wins = F.filter(
        entries, lambda e, i: F.array_position(F.reverse(keys), e["key"]) == F.size(entries) - i
    )
    return F.map_from_entries(last_wins)


def build_configs(runs: DataFrame, json_docs: DataFrame) -> DataFrame:
    """One row per tournament and config of its base configs, flattened.

    Columns: tournament, id, group, n_steps, attrs.
    """
    rows = _config_groups_exploded(runs, json_docs).withColumn("flat", flatten_config(F.col("config")))
    rows = rows.select(
        "tournament",
        F.try_element_at("flat", F.lit("config_id")).alias("id"),
        "group",
        F.try_element_at("flat", F.lit("n_steps")).try_cast("double").cast("int").alias("n_steps"),
        F.map_filter("flat", lambda k, v: ~k.isin("config_id", "n_steps")).alias("attrs"),
        F.struct("gpos", "cpos").alias("ord"),
    ).where(F.col("id").isNotNull())
    first = rows.groupBy("tournament", "id").agg(F.min_by(F.struct("group", "n_steps", "attrs"), "ord").alias("c"))
    return first.select("tournament", "id", "c.group", "c.n_steps", "c.attrs")


def world_documents(log_files: DataFrame, json_docs: DataFrame) -> DataFrame:
    """Per folder: listing flags plus the parsed info.json and agents.json documents.

    The documents are shuffled to their folders. Their files are much smaller
    than their texts, so they would otherwise be sent whole to the driver.
    Columns: folder, flags..., info_body, agents_body, info_v, agents_v.
    """
    info = documents(json_docs, "info.json").withColumnRenamed("body", "info_body")
    agents = documents(json_docs, "agents.json").withColumnRenamed("body", "agents_body")
    return (
        folder_flags(log_files)
        .join(info.hint("merge"), "folder", "left")
        .join(agents.hint("merge"), "folder", "left")
        .withColumn("info_v", json_object(F.col("info_body")))
        .withColumn("agents_v", json_object(F.col("agents_body")))
    )


def _reason(docs: DataFrame) -> Column:
    info_ok = F.col("info_v").isNotNull() & integral_field(F.col("info_body"), "n_steps").isNotNull()
    return (
        F.when(~F.coalesce(F.col("has_stats"), F.lit(False)), F.lit("no_stats"))
        .when(F.col("info_body").isNull(), F.lit("no_info"))
        .when(~info_ok, F.lit("bad_info"))
        .when(F.col("agents_body").isNull(), F.lit("no_agents"))
        .when(F.col("agents_v").isNull(), F.lit("bad_agents"))
    )


def world_candidates(
    runs: DataFrame,
    log_files: DataFrame,
    json_docs: DataFrame,
    mapping: Sequence[tuple[str, str]] | str = DEFAULT_PATH_MAP,
) -> DataFrame:
    """Discovered world folders plus folders named by assigned configs, each with its failing reason.

    reason is null for a valid world.  Columns: path, tournament_path, reason, n_steps, agents_body,
    info_body.
    """
    discovered = runs.where(F.col("kind") == "world").select("path", "tournament_path")
    assigned = assigned_worlds(runs, json_docs, mapping).select(
        "path", F.col("tournament_folder").alias("tournament_path")
    )
    extra = assigned.join(discovered.select("path"), "path", "left_anti").dropDuplicates(["path"])
    candidates = discovered.unionByName(extra)
    docs = world_documents(log_files, json_docs)
    joined = candidates.join(docs, candidates["path"] == docs["folder"], "left")
    return joined.select(
        "path",
        "tournament_path",
        _reason(joined).alias("reason"),
        integral_field(F.col("info_body"), "n_steps").alias("n_steps"),
        "agents_body",
        "info_body",
        *[c for c in ("lists_contracts", "lists_full_info", "lists_negotiations", "lists_breaches")],
    )


def quarantine_worlds(candidates: DataFrame) -> DataFrame:
    """Every candidate world that cannot be compiled, with the first failing reason.

    Columns: path, reason.
    """
    return candidates.where(F.col("reason").isNotNull()).select("path", "reason")


def rejects_by_tournament(quarantine: DataFrame, runs: DataFrame, assigned: DataFrame) -> DataFrame:
    """Quarantined world folders per tournament and reason.

    A folder belongs to the tournament around it and to every tournament whose
    assigned configs name it, or to 'none'. It counts once for each tournament
    name.  Columns: tournament, reason, n.
    """
    around = runs.where(F.col("kind") == "tournament").select(F.col("path").alias("owner"))
    inside = quarantine.join(around, parent_folder(F.col("path")) == F.col("owner"))
    owners = inside.select("path", last_segment(F.col("owner")).alias("tournament"))
    owners = owners.union(assigned.select("path", "tournament")).distinct().withColumnRenamed("path", "named")
    owned = quarantine.join(owners, F.col("path").eqNullSafe(F.col("named")), "left")
    return owned.groupBy(F.coalesce("tournament", F.lit("none")).alias("tournament"), "reason").agg(F.count(F.lit(1)).alias("n"))


def build_worlds(
    candidates: DataFrame,
    runs: DataFrame,
    json_docs: DataFrame,
    config_groups_by_config: DataFrame,
    mapping: Sequence[tuple[str, str]] | str = DEFAULT_PATH_MAP,
) -> DataFrame:
    """Valid worlds with tournament, config, group, length in steps and agent count.

    Columns: tournament, world, path, config, group, n_steps, n_agents, plus the internal
    columns folder, agents_body, info_body and the listing flags used by the fact tables.
    """
    valid = candidates.where(F.col("reason").isNull() & F.col("path").isNotNull())
    discovered = runs.where(F.col("kind") == "world").select("path")
    valid = valid.join(discovered, "path", "left_semi")
    entries = (
        assigned_worlds(runs, json_docs, mapping)
        .select("path", F.col("config").alias("a_config"), F.col("n_agents").alias("a_n_agents"), "batch", "entry")
        .groupBy("path")
        .agg(F.min_by(F.struct("a_config", "a_n_agents"), F.struct("batch", "entry")).alias("a"))
    )
    standalone_agents = F.size(
        F.filter(
            F.map_keys(F.from_json("agents_body", "map<string,string>")),
            lambda k: ~k.isin(*SYSTEM_AGENTS),
        )
    )
    in_tournament = F.col("tournament_path").isNotNull()
    worlds = valid.join(entries, "path", "left").select(
        F.when(in_tournament, last_segment(F.col("tournament_path"))).otherwise(F.lit("none")).alias("tournament"),
        last_segment(F.col("path")).alias("world"),
        F.col("path"),
        F.when(in_tournament, F.col("a.a_config")).otherwise(F.lit("none")).alias("config"),
        F.col("n_steps"),
        F.when(in_tournament, F.col("a.a_n_agents")).otherwise(standalone_agents).cast("int").alias("n_agents"),
        F.col("path").alias("folder"),
        "agents_body",
        "info_body",
        "lists_contracts",
        "lists_full_info",
        "lists_negotiations",
        "lists_breaches",
    )
    groups = config_groups_by_config.select(
        F.col("tournament").alias("g_tournament"), F.col("id").alias("g_config"), F.col("group").alias("g_group")
    )
    return worlds.join(
        groups,
        (worlds["tournament"] == groups["g_tournament"]) & (worlds["config"] == groups["g_config"]),
        "left",
    ).select(
        "tournament",
        "world",
        "path",
        "config",
        F.coalesce(F.col("g_group"), F.lit("none")).alias("group"),
        "n_steps",
        "n_agents",
        "folder",
        "agents_body",
        "info_body",
        "lists_contracts",
        "lists_full_info",
        "lists_negotiations",
        "lists_breaches",
    )


WORLD_COLUMNS = ("tournament", "world", "path", "config", "group", "n_steps", "n_agents")


def world_context(worlds: DataFrame) -> DataFrame:
    """What every fact table needs of its world, one row per valid world.

    The roster maps each agents.json name (system parties included) to its
    shortened type; the file columns say which log file each fact table reads.
    Columns: folder, tournament, world, config, group, n_steps, roster, stats_file, contracts_file,
    negotiations_file, breaches_file.
    """
    parsed = F.from_json("agents_body", AGENT_ENTRY_SCHEMA)
    folder = F.col("folder")
    return worlds.select(
        "folder",
        "tournament",
        "world",
        "config",
        "group",
        "n_steps",
        F.transform_values(parsed, lambda k, v: short_type(v["type"])).alias("roster"),
        F.concat(folder, F.lit("/stats.csv")).alias("stats_file"),
        F.when(F.col("lists_contracts"), F.concat(folder, F.lit("/contracts.csv")))
        .when(F.col("lists_full_info"), F.concat(folder, F.lit("/contracts_full_info.csv")))
        .alias("contracts_file"),
        F.concat(folder, F.lit("/negotiations.csv")).alias("negotiations_file"),
        F.concat(folder, F.lit("/breaches.csv")).alias("breaches_file"),
    )


def agent_roster(worlds: DataFrame) -> DataFrame:
    """Every agents.json entry of every valid world, system parties included, in key order.

    Columns: folder, tournament, world, config, group, agent_ord, name, full_type, type, entry_input,
    info_body.
    """
    parsed = F.from_json("agents_body", AGENT_ENTRY_SCHEMA)
    exploded = worlds.select(
        "folder", "tournament", "world", "config", "group", "info_body",
        F.posexplode(parsed).alias("agent_ord", "name", "entry"),
    )
    return exploded.select(
        "folder",
        "tournament",
        "world",
        "config",
        "group",
        F.col("agent_ord").cast("int").alias("agent_ord"),
        "name",
        F.col("entry.type").alias("full_type"),
        short_type(F.col("entry.type")).alias("type"),
        F.col("entry.input_product").alias("entry_input"),
        "info_body",
    )


def base_agents(worlds: DataFrame) -> DataFrame:
    """Non-system agents of valid worlds with their profile attributes (no score yet).

    Columns: folder, tournament, world, name, type, agent_ord, input_product, cost, initial_balance,
    is_default, is_builtin, config, group.
    """
    roster = agent_roster(worlds).where(~F.col("name").isin(*SYSTEM_AGENTS))
    info = F.from_json("info_body", INFO_SCHEMA)
    with_info = roster.withColumn("info", info)
    name = F.col("name")
    profile = F.try_element_at(F.col("info.agent_profiles"), name)
    balances = F.col("info.agent_initial_balances")
    order_keys = F.coalesce(F.map_keys(balances), F.map_keys(F.col("info.agent_profiles")))
    flags = F.col("info.is_default")
    idx = F.coalesce(F.array_position(order_keys, name), F.lit(0))
    paired = F.when(flags.isNull(), F.lit(False)).when(
        (idx == 0) | (idx > F.size(flags)), F.lit(True)
    ).otherwise(F.coalesce(F.get(flags, (idx - 1).cast("int")), F.lit(True)))
    return with_info.select(
        "folder",
        "tournament",
        "world",
        "name",
        "type",
        "agent_ord",
        F.coalesce(nan_to_null(profile["input_product"]), nan_to_null(F.col("entry_input"))).try_cast("int").alias("input_product"),
        least_number(profile["costs"]).alias("cost"),
        nan_to_null(F.try_element_at(balances, name)).alias("initial_balance"),
        paired.alias("is_default"),
        F.coalesce(F.col("full_type").startswith(BUILTIN_PREFIX), F.lit(False)).alias("is_builtin"),
        "config",
        "group",
    )


AGENT_COLUMNS = (
    "tournament",
    "world",
    "name",
    "type",
    "agent_ord",
    "input_product",
    "cost",
    "initial_balance",
    "is_default",
    "is_builtin",
    "final_score",
    "config",
    "group",
)


def infer_world_configs(worlds: DataFrame) -> DataFrame:
    """Config inferred from the world name (text before the first '_'), with worlds per config.

    Columns: tournament, config, n_worlds.
    """
    return (
        worlds.select("tournament", F.substring_index("world", "_", 1).alias("config"))
        .groupBy("tournament", "config")
        .agg(F.count(F.lit(1)).alias("n_worlds"))
    )
