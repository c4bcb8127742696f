"""The log compiler: raw log tables in, the thirteen normalised tables out.

``LogCompiler`` holds the raw tables of one log tree and builds every
compiled table as a lazy DataFrame, each built once per compiler.  Nothing
runs until an action (a write, a count, a collect) is called by the user.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.constants import DEFAULT_PATH_MAP, SYSTEM_AGENTS
from tradescope.operators import contracts as C
from tradescope.operators import dimensions as D
from tradescope.operators import negotiations as N
from tradescope.operators import runs as R
from tradescope.operators import stats as S
from tradescope.sources.dataset import configured_folder
from tradescope.sources.logtables import LogTables

# The compiled tables, in the order they are written.
TABLES = (
    "tournaments",
    "groups",
    "configs",
    "worlds",
    "agents",
    "agent_stats",
    "product_stats",
    "world_stats",
    "contracts",
    "contract_stats",
    "negotiations",
    "offers",
    "breaches",
)


class LogCompiler:
    """Builds the compiled tables of one log tree from its raw tables."""

    def __init__(
        self,
        raw: LogTables,
        path_map: Sequence[tuple[str, str]] | str = DEFAULT_PATH_MAP,
        materialize: bool = True,
    ):
        self.raw = raw
        self.path_map = R.parse_path_map(path_map) if isinstance(path_map, str) else tuple(path_map)
        self.materialize = materialize

    def _cut(self, df: DataFrame) -> DataFrame:
        """Materialise a small per-world table once and cut its lineage.

        Dimension tables (one row per world or agent) feed many branches of
        every fact plan.  A reliable checkpoint in the cluster's checkpoint
        folder computes them once, survives the loss of executors, and keeps
        the downstream plans short.
        """
        if not self.materialize:
            return df
        configured_folder(df.sparkSession)
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return df.checkpoint(eager=True)
        finally:
            df.unpersist()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> LogCompiler:
        """Compiler over the raw tables stored as Parquet under `folder`."""
        return cls(LogTables.read(spark, folder), **kwargs)

    # -- discovery -----------------------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        return self._cut(R.discover_runs(self.raw.log_files))

    @cached_property
    def remapped_worlds(self) -> DataFrame:
        return R.remap_world_paths(self.runs, self.raw.json_docs, self.path_map)

    # -- dimensions ----------------------------------------------------------------
    @cached_property
    def tournaments(self) -> DataFrame:
        return D.build_tournaments(self.runs)

    @cached_property
    def groups(self) -> DataFrame:
        return D.build_config_groups(self.runs, self.raw.json_docs)

    @cached_property
    def configs(self) -> DataFrame:
        return D.build_configs(self.runs, self.raw.json_docs)

    @cached_property
    def candidates(self) -> DataFrame:
        return D.world_candidates(self.runs, self.raw.log_files, self.raw.json_docs, self.path_map)

    @cached_property
    def quarantine(self) -> DataFrame:
        return D.quarantine_worlds(self.candidates)

    @cached_property
    def world_rows(self) -> DataFrame:
        """Valid worlds with the internal columns the fact tables need."""
        return self._cut(D.build_worlds(self.candidates, self.runs, self.raw.json_docs, self.configs, self.path_map))

    @cached_property
    def worlds(self) -> DataFrame:
        return self.world_rows.select(*D.WORLD_COLUMNS)

    @cached_property
    def context(self) -> DataFrame:
        return D.world_context(self.world_rows)

    @cached_property
    def roster(self) -> DataFrame:
        return D.agent_roster(self.world_rows)

    @cached_property
    def base_agents(self) -> DataFrame:
        return D.base_agents(self.world_rows)

    @cached_property
    def agent_rows(self) -> DataFrame:
        """Agents with their final score, keeping the folder key."""
        stats = self.raw.stats_lines.join(
            self.context.select(F.col("stats_file").alias("file_path")), "file_path", "left_semi"
        )
        scores = S.final_scores(stats, self.base_agents)
        return self._cut(self.base_agents.join(scores, ["folder", "name"], "left"))

    @cached_property
    def agents(self) -> DataFrame:
        return self.agent_rows.select(*D.AGENT_COLUMNS)

    # -- stats ---------------------------------------------------------------------
    @cached_property
    def stats_plan(self) -> DataFrame:
        return S.stats_plan(self.raw.stats_lines, self.context, self.roster, self.base_agents)

    @cached_property
    def stats_rows(self) -> DataFrame:
        return S.stats_rows(self.raw.stats_lines, self.stats_plan)

    @cached_property
    def agent_metrics(self) -> DataFrame:
        return S.agent_metrics(self.stats_rows)

    @cached_property
    def agent_stats(self) -> DataFrame:
        return S.build_agent_stats(self.agent_metrics)

    @cached_property
    def product_stats(self) -> DataFrame:
        return S.build_product_stats(self.stats_rows)

    @cached_property
    def world_stats(self) -> DataFrame:
        return S.build_world_stats(self.stats_rows)

    # -- facts ---------------------------------------------------------------------
    @cached_property
    def contract_rows(self) -> DataFrame:
        """Contracts with the internal folder and n_steps columns."""
        return C.build_contracts(self.raw.contract_log, self.context)

    @cached_property
    def contracts(self) -> DataFrame:
        return self.contract_rows.select(*C.CONTRACT_COLUMNS)

    @cached_property
    def contract_stats(self) -> DataFrame:
        return C.build_contract_stats(self.contract_rows)

    @cached_property
    def negotiation_rows(self) -> DataFrame:
        return N.build_negotiations(self.raw.negotiation_log, self.context)

    @cached_property
    def negotiations(self) -> DataFrame:
        return self.negotiation_rows.select(*N.NEGOTIATION_COLUMNS)

    @cached_property
    def offers(self) -> DataFrame:
        return N.build_offers(self.negotiation_rows)

    @cached_property
    def breach_rows(self) -> DataFrame:
        return C.build_breaches(self.raw.breach_log, self.context)

    @cached_property
    def breaches(self) -> DataFrame:
        return self.breach_rows.select(*C.BREACH_COLUMNS)

    @contextmanager
    def shared(self) -> Iterator[None]:
        """Keep the rows that feed several tables while tables are written in this block.

        Each raw table is then read, shuffled and parsed once. A lost
        executor's rows are computed again.
        """
        frames = [self.stats_rows, self.contract_rows, self.negotiation_rows, self.world_rows]
        for df in frames:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield
        finally:
            for df in frames:
                df.unpersist()

    # -- access --------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A compiled table by name."""
        if name not in TABLES and name != "quarantine":
            raise KeyError(f"unknown table {name!r}; known tables are {TABLES}")
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        """All compiled tables by name."""
        return {name: self.table(name) for name in TABLES}

    def system_parties(self) -> tuple[str, ...]:
        return SYSTEM_AGENTS


def non_system(df: DataFrame, column: str) -> DataFrame:
    """Rows whose party column is not a system party."""
    return df.where(~F.col(column).isin(*SYSTEM_AGENTS))
