"""Discovery of tournament and world folders, and path remapping of moved logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradescope.constants import DEFAULT_PATH_MAP
from tradescope.functions.columns import last_segment, parent_folder

# Shape of assigned_configs.json: batches of world entries.
ASSIGNED_SCHEMA = (
    "array<array<struct<config_id:string,__dir_name:string,is_default:array<boolean>,"
    "world_params:struct<name:string>>>>"
)


def listed_files(log_files: DataFrame) -> DataFrame:
    """The listing without files under folders whose name starts with '_' (tool output)."""
    return log_files.where(~F.col("file_path").contains("/_")).select(
        "file_path",
        "length",
        "modified",
        parent_folder(F.col("file_path")).alias("folder"),
        last_segment(F.col("file_path")).alias("file_name"),
    )


def folder_flags(log_files: DataFrame) -> DataFrame:
    """Per folder: which of the known log files it lists, and which are non-empty."""
    files = listed_files(log_files)
    name, length = F.col("file_name"), F.col("length")

    def listed(file_name: str) -> Column:
        return F.bool_or(name == file_name)

    def non_empty(file_name: str) -> Column:
        return F.bool_or((name == file_name) & (length > 0))

    return files.groupBy("folder").agg(
        non_empty("scores.csv").alias("has_scores"),
        non_empty("assigned_configs.json").alias("has_assigned"),
        non_empty("stats.csv").alias("has_stats"),
        listed("info.json").alias("lists_info"),
        listed("agents.json").alias("lists_agents"),
        listed("contracts.csv").alias("lists_contracts"),
        listed("contracts_full_info.csv").alias("lists_full_info"),
        listed("negotiations.csv").alias("lists_negotiations"),
        listed("breaches.csv").alias("lists_breaches"),
    )


def discover_runs(log_files: DataFrame) -> DataFrame:
    """Tournament and world folders of a log tree.

    A folder is a tournament if it holds non-empty ``scores.csv`` and
    ``assigned_configs.json``; otherwise a world if it holds a non-empty
    ``stats.csv``.  A world's ``tournament_path`` is its parent folder when that
    parent is a tournament.

    Columns: path, kind, tournament_path.
    """
    flags = folder_flags(log_files)
    kinds = flags.select(
        F.col("folder").alias("path"),
        F.when(F.col("has_scores") & F.col("has_assigned"), F.lit("tournament"))
        .when(F.col("has_stats"), F.lit("world"))
        .alias("kind"),
    ).where(F.col("kind").isNotNull())
    tournaments = kinds.where(F.col("kind") == "tournament").select(F.col("path").alias("tournament_path"))
    return (
        kinds.withColumn("parent", parent_folder(F.col("path")))
        .join(tournaments, F.col("parent") == F.col("tournament_path"), "left")
        .select(
            "path",
            "kind",
            F.when(F.col("kind") == "world", F.col("tournament_path")).alias("tournament_path"),
        )
    )


def parse_path_map(text: str) -> tuple[tuple[str, str], ...]:
    """Path mapping given as 'old:new:old:new' text, as ordered (old, new) pairs."""
    parts = text.split(":")
    if len(parts) % 2:
        raise ValueError("a path mapping needs an even number of ':'-separated parts")
    return tuple(zip(parts[0::2], parts[1::2]))


def remap(path: Column, mapping: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered literal replacements to a path column."""
    for old, new in mapping:
        path = F.replace(path, F.lit(old), F.lit(new))
    return path


def documents(json_docs: DataFrame, file_name: str) -> DataFrame:
    """JSON documents of one file name, keyed by their folder.  Columns: folder, body."""
    return json_docs.where(F.col("file_path").endswith("/" + file_name)).select(
        parent_folder(F.col("file_path")).alias("folder"), "body"
    )


def tournament_folders(runs: DataFrame) -> DataFrame:
    """Tournament folders with their names.  Columns: folder, tournament."""
    return runs.where(F.col("kind") == "tournament").select(
        F.col("path").alias("folder"), last_segment(F.col("path")).alias("tournament")
    )


def assigned_worlds(
    runs: DataFrame, json_docs: DataFrame, mapping: Sequence[tuple[str, str]] | str = DEFAULT_PATH_MAP
) -> DataFrame:
    """Every world entry of every tournament's assigned configs, with its folder remapped.

    The input documents are only read, never changed.

    Columns: tournament, tournament_folder, world, dir_name, path, config, n_agents, batch, entry.
    """
    if isinstance(mapping, str):
        mapping = parse_path_map(mapping)
    docs = documents(json_docs, "assigned_configs.json").join(tournament_folders(runs), "folder")
    batches = docs.select(
        "tournament",
        F.col("folder").alias("tournament_folder"),
        F.posexplode(F.from_json("body", ASSIGNED_SCHEMA)).alias("batch", "entries"),
    )
    entries = batches.select(
        "tournament", "tournament_folder", "batch", F.posexplode("entries").alias("entry", "e")
    )
    return entries.select(
        "tournament",
        "tournament_folder",
        F.col("e.world_params.name").alias("world"),
        F.col("e.__dir_name").alias("dir_name"),
        remap(F.col("e.__dir_name"), mapping).alias("path"),
        F.col("e.config_id").alias("config"),
        F.size("e.is_default").alias("n_agents"),
        "batch",
        "entry",
    ).withColumn("n_agents", F.when(F.col("n_agents") >= 0, F.col("n_agents")))


def remap_world_paths(
    runs: DataFrame, json_docs: DataFrame, mapping: Sequence[tuple[str, str]] | str = DEFAULT_PATH_MAP
) -> DataFrame:
    """Recorded world folders of each tournament resolved after the logs moved.

    Columns: tournament, world, dir_name, path.
    """
    return assigned_worlds(runs, json_docs, mapping).select("tournament", "world", "dir_name", "path")
