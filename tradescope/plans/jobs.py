"""Ready-to-run jobs: each reads the raw log tables under a folder and answers one question.

Every job takes ``(spark, folder)``, where ``folder`` holds the six raw
tables as ``<table>.parquet``, and returns a lazy DataFrame built with the
library's default parameters.  Jobs that write (compilation, exports, stream
progress) use a fresh sub-folder of the shared folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradescope.operators import contracts as C
from tradescope.operators import dimensions as D
from tradescope.operators import integrity as I
from tradescope.operators import negotiations as N
from tradescope.operators import network as NW
from tradescope.operators import overview as O
from tradescope.operators import profile as P
from tradescope.operators import reports as R
from tradescope.operators import runs as RUNS
from tradescope.operators import scores as SC
from tradescope.operators import selection as SEL
from tradescope.operators import series as SER
from tradescope.operators import stats as ST
from tradescope.plans.compiler import LogCompiler
from tradescope.plans.compile import compile_logs as run_compile
from tradescope.sources import dataset as DS


def _compiler(spark: SparkSession, folder: str) -> LogCompiler:
    return LogCompiler.from_folder(spark, folder)


# -- compilation and dimensions -------------------------------------------------------
def compile_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Compile the whole log tree into a fresh dataset folder; (table, rows) per written table."""
    return run_compile(_compiler(spark, folder), DS.fresh_folder(spark, "compiled"))


def discover_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).runs


def remap_world_paths(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).remapped_worlds


def build_tournaments(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).tournaments


def build_config_groups(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).groups


def build_configs(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).configs


def build_worlds(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).worlds


def build_agents(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).agents


def quarantine_worlds(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).quarantine


def world_rejects_by_tournament(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return D.rejects_by_tournament(c.quarantine, c.runs, RUNS.assigned_worlds(c.runs, c.raw.json_docs, c.path_map))


def infer_world_configs(spark: SparkSession, folder: str) -> DataFrame:
    return D.infer_world_configs(_compiler(spark, folder).worlds)


# -- facts ------------------------------------------------------------------------------
def build_agent_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).agent_stats


def build_product_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).product_stats


def build_world_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).world_stats


def build_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).contracts


def build_contract_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).contract_stats


def build_negotiations(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).negotiations


def build_negotiation_stats(spark: SparkSession, folder: str) -> DataFrame:
    return N.build_negotiation_stats(_compiler(spark, folder).negotiations)


def build_offers(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).offers


def build_breaches(spark: SparkSession, folder: str) -> DataFrame:
    return _compiler(spark, folder).breaches


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ST.product_summary(_compiler(spark, folder).product_stats)


def trade_rollup_by_party(spark: SparkSession, folder: str) -> DataFrame:
    return C.rollup_by_party(_compiler(spark, folder).contract_stats, "seller")


def check_dataset(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return I.check_dataset(c.agents, c.contracts, c.negotiations, c.breaches)


# -- exploration ------------------------------------------------------------------------
def describe_tables(spark: SparkSession, folder: str) -> DataFrame:
    return DS.describe_tables(spark, _compiler(spark, folder).tables())


# The default question of the SQL job: trade per world and product.
EXPLORE_QUERY = """
SELECT c.tournament, c.world, c.product,
       COUNT(*) AS n_contracts,
       SUM(c.quantity) AS quantity,
       SUM(c.quantity * c.unit_price) AS value,
       COALESCE(SUM(b.n), 0) AS n_breaches
FROM contracts c
LEFT JOIN (SELECT tournament, world, contract, COUNT(DISTINCT id) AS n FROM breaches GROUP BY ALL) b
  ON b.tournament = c.tournament AND b.world = c.world AND b.contract = c.id
GROUP BY c.tournament, c.world, c.product
"""


def sql_explore(spark: SparkSession, folder: str) -> DataFrame:
    return DS.sql_explore(spark, _compiler(spark, folder).tables(), EXPLORE_QUERY)


def export_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    with c.shared():
        return DS.export_csv_tables(spark, c.tables(), DS.fresh_folder(spark, "csv"))


def contract_table_view(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return P.contract_table_view(c.contracts, c.worlds)


def drop_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return P.drop_constant_columns(P.contract_table_view(c.contracts, c.worlds))


def histogram_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return P.histogram(_compiler(spark, folder).contracts, "unit_price", bins=20)


def histogram_negotiation_rounds(spark: SparkSession, folder: str) -> DataFrame:
    negs = P.negotiation_outcome(_compiler(spark, folder).negotiations)
    return P.histogram(negs, "rounds", bins=20, by="outcome").select("outcome", "bin", "bin_lo", "bin_hi", "n")


# -- selections and filters -------------------------------------------------------------
def select_worlds(spark: SparkSession, folder: str) -> DataFrame:
    return SEL.select_worlds(_compiler(spark, folder).worlds)


def select_agents(spark: SparkSession, folder: str) -> DataFrame:
    return SEL.select_agents(_compiler(spark, folder).agents).select("tournament", "world", "name", "type")


def limit_worlds(spark: SparkSession, folder: str) -> DataFrame:
    return SEL.limit_worlds(_compiler(spark, folder).worlds, n=10, offset=0)


def selection_domains(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return SEL.selection_domains(c.worlds, c.agents, c.contracts)


def filter_participants(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    rows = SEL.filter_participants(c.contracts, SEL.select_agents(c.agents), c.worlds)
    return rows.select("tournament", "world", "id", "seller", "buyer")


def filter_by_time(spark: SparkSession, folder: str) -> DataFrame:
    rows = C.filter_by_time(_compiler(spark, folder).contracts, steps=(10, 30), times=(0.0, 0.5))
    return rows.select("tournament", "world", "id", "signed_step", "concluded_step")


# Default clauses of the agent statistics filter.
DEFAULT_STAT_CLAUSES = (
    {"type": ["factorysim.CautiousTrader"], "step": [0, 9]},
    {"bankrupt": [True]},
)


def filter_stat_clauses(spark: SparkSession, folder: str) -> DataFrame:
    rows = SEL.filter_any(_compiler(spark, folder).agent_stats, DEFAULT_STAT_CLAUSES)
    return rows.select("tournament", "world", "name", "step", "type", "bankrupt", "balance")


def filter_exogenous(spark: SparkSession, folder: str) -> DataFrame:
    rows = C.filter_exogenous(_compiler(spark, folder).contracts, by="party", keep=False)
    return rows.select("tournament", "world", "id", "seller", "buyer", "n_neg_steps")


def filter_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    rows = N.filter_outcomes(_compiler(spark, folder).negotiations)
    return rows.select("tournament", "world", "id", "broken", "timedout", "quantity", "unit_price")


# -- time series ------------------------------------------------------------------------
def world_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "world_series")


def product_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "product_series")


def agent_type_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "agent_type_series")


def agent_series(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "agent_series")


def trade_series_world(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "trade_series_world")


def trade_series_type_pair(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "trade_series_type_pair")


def trade_series_agent_pair(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "trade_series_agent_pair")


def trade_series_product(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "trade_series_product")


def trade_series_seller(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "trade_series_seller")


def trade_series_buyer(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "trade_series_buyer")


def trade_series_seller_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "trade_series_seller_type")


def trade_series_buyer_type(spark: SparkSession, folder: str) -> DataFrame:
    return R.report(_compiler(spark, folder).table, "trade_series_buyer_type")


def tournament_reports(spark: SparkSession, folder: str) -> DataFrame:
    return R.tournament_reports(_compiler(spark, folder).table)


def _side_rollup(c: LogCompiler, side: str) -> DataFrame:
    rollup = C.rollup_by_party(c.contract_stats, side)
    return SEL.filter_party(rollup, SEL.select_agents(c.agents), "party")


def bootstrap_band(spark: SparkSession, folder: str) -> DataFrame:
    rows = _side_rollup(_compiler(spark, folder), "seller").withColumnRenamed("party_type", "seller_type")
    return SER.bootstrap_band(
        rows,
        group=["seller_type", "relative_time"],
        key=["tournament", "world", "product", "party", "seller_type", "step"],
        value="signed_total_price",
        level=95,
        n_boot=1000,
        seed=7,
    )


# -- networks ---------------------------------------------------------------------------
def trade_edges(spark: SparkSession, folder: str) -> DataFrame:
    return NW.trade_edges(_compiler(spark, folder).contracts, event="signed")


def network_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return NW.network_nodes(_compiler(spark, folder).agents)


def pair_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return NW.pair_ledger(_compiler(spark, folder).contracts)


def negotiation_edges(spark: SparkSession, folder: str) -> DataFrame:
    return NW.negotiation_edges(_compiler(spark, folder).negotiations)


def negotiation_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return NW.negotiation_ledger(_compiler(spark, folder).negotiations)


def agent_level_flows(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return NW.level_flows(c.contracts, c.agents)


def negotiation_concessions(spark: SparkSession, folder: str) -> DataFrame:
    return N.negotiation_concessions(_compiler(spark, folder).negotiation_rows)


def negotiation_trace(spark: SparkSession, folder: str) -> DataFrame:
    return N.negotiation_trace(_compiler(spark, folder).negotiation_rows)


def contract_lineage(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return N.contract_lineage(c.contracts, c.offers)


# -- scores -----------------------------------------------------------------------------
def _non_default_agents(c: LogCompiler) -> DataFrame:
    return SEL.select_agents(c.agents)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return SC.head_to_head(_non_default_agents(_compiler(spark, folder)))


def score_totals(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_totals(_non_default_agents(_compiler(spark, folder)))


def score_factors(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_factors(_compiler(spark, folder).agents, factor="input_product")


def score_factor_screen(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_factor_screen(_compiler(spark, folder).agents)


def tournament_standings(spark: SparkSession, folder: str) -> DataFrame:
    return SC.tournament_standings(_compiler(spark, folder).agents)


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return SC.score_quantiles_approx(_compiler(spark, folder).agents)


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return SC.box_summary(_compiler(spark, folder).agents)


# -- overviews --------------------------------------------------------------------------
def agent_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return O.agent_trade_summary(c.agents, c.contracts, c.breaches)


def world_trade_overview(spark: SparkSession, folder: str) -> DataFrame:
    c = _compiler(spark, folder)
    return O.world_trade_overview(c.worlds, c.contracts, c.negotiations)


def breach_summary_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return O.breach_summary_by_type(_compiler(spark, folder).breaches)


def signed_value_by_seller_type(spark: SparkSession, folder: str) -> DataFrame:
    """The headline question: how signed trade value per seller evolves for each seller type."""
    chosen = R.Selection(metrics=["signed_total_price"])
    return R.report(_compiler(spark, folder).table, "trade_series_seller_type", chosen).drop("metric")


# -- streams ----------------------------------------------------------------------------
# Bytes of files that one micro-batch of a stream takes.
STREAM_BATCH = 1 << 30


def stream_contracts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Contract log rows streamed and upserted by (tournament, world, id); the merged table."""
    from tradescope.streaming import streams as STR

    c = _compiler(spark, folder)
    work = DS.fresh_folder(spark, "contracts-upsert")
    store = STR.contracts_store(spark, f"{work}/table")
    rows = STR.raw_stream(spark, folder, "contract_log", c.raw.contract_log.schema, bytes_per_batch=STREAM_BATCH)
    STR.upsert_contracts(rows, c, store, f"{work}/checkpoint").awaitTermination()
    return store.read(c.contracts.schema)


def stream_latest_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Stats lines streamed; each agent's balance at the latest step seen in its world."""
    from tradescope.streaming import streams as STR
    from tradescope.streaming.store import DeltaStore

    c = _compiler(spark, folder)
    work = DS.fresh_folder(spark, "latest-balances")
    store = DeltaStore(spark, f"{work}/table", STR.BALANCE_KEYS)
    lines = STR.raw_stream(spark, folder, "stats_lines", c.raw.stats_lines.schema, bytes_per_batch=STREAM_BATCH)
    STR.track_balances(lines, c, store, f"{work}/checkpoint").awaitTermination()
    return store.read(STR.BALANCE_SCHEMA)


def stream_negotiation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Negotiation rows streamed; running agreed / broken / timed-out counts per world."""
    from tradescope.streaming import streams as STR
    from tradescope.streaming.store import DeltaStore

    c = _compiler(spark, folder)
    work = DS.fresh_folder(spark, "negotiation-outcomes")
    store = DeltaStore(spark, f"{work}/table", STR.OUTCOME_KEYS)
    rows = STR.raw_stream(spark, folder, "negotiation_log", c.raw.negotiation_log.schema, bytes_per_batch=STREAM_BATCH)
    STR.track_outcomes(rows, c, store, f"{work}/checkpoint").awaitTermination()
    return store.read(STR.OUTCOME_SCHEMA)


def incremental_compile(spark: SparkSession, folder: str) -> DataFrame:
    """The file listing streamed; compiled tables kept current; (table, rows) at the end."""
    from tradescope.sources.logtables import LogTables
    from tradescope.streaming import streams as STR
    from tradescope.streaming.incremental import IncrementalCompiler

    raw = LogTables.read(spark, folder)
    work = DS.fresh_folder(spark, "incremental")
    inc = IncrementalCompiler(spark, raw, f"{work}/state")
    listing = STR.raw_stream(spark, folder, "log_files", raw.log_files.schema, bytes_per_batch=STREAM_BATCH)
    inc.start(listing, f"{work}/checkpoint").awaitTermination()
    return inc.row_counts()
