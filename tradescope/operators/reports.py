"""Time-series reports of any selection of worlds, agents, products and times.

A report takes one compiled table, keeps the selected rows, and averages its
metrics for each series and point in time. `REPORTS` lists what the reports
differ in. All functions take `table`, which gives a compiled table by name:
that of a compiler, or the lookup of a loaded dataset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.constants import AGENT_STAT_COLUMNS, PRODUCT_METRICS, TRADE_METRICS
from tradescope.operators.contracts import rollup_by_party
from tradescope.operators.selection import filter_participants, select_agents
from tradescope.operators.series import band, bankruptcy_as_rate, drop_inactive, metric_bands, with_pair_labels
from tradescope.sources.dataset import fresh_folder, written

Tables = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Selection:
    """What a report covers; None leaves a part unrestricted.

    A report applies what its rows have: products, for example, don't restrict
    agents' balances. Ranges include both ends. `metrics` may name metrics of
    several reports; each takes its own. `active_only` leaves out trade
    measures of steps at which their event didn't happen.
    """

    worlds: Sequence[str] | None = None
    types: Sequence[str] | None = None
    agents: Sequence[str] | None = None
    products: Sequence[int] | None = None
    include_default: bool = False
    steps: tuple[float, float] | None = None
    times: tuple[float, float] | None = None
    metrics: Sequence[str] | None = None
    x: str = "relative_time"
    active_only: bool = False

    def restrict(self, rows: DataFrame) -> DataFrame:
        """The rows of the selected worlds, products and times."""
        for column, values in (("world", self.worlds), ("product", self.products)):
            if values is not None and column in rows.columns:
                rows = rows.where(F.col(column).isin(list(values)))
        for column, limits in (("step", self.steps), ("relative_time", self.times)):
            if limits is not None:
                rows = rows.where(F.col(column).between(*limits))
        return rows


class Report(NamedTuple):
    """The table of a report, its series, its default and possible metrics, and the columns that name agents."""

    source: str
    series: tuple[str, ...]
    metrics: tuple[str, ...] | None = None
    possible: tuple[str, ...] | None = None
    parties: tuple[str, ...] = ()


def _trades(series: tuple[str, ...], parties: tuple[str, ...] = ("seller", "buyer")) -> Report:
    return Report("contract_stats", series, TRADE_METRICS, TRADE_METRICS, parties)


REPORTS = {
    "world_series": Report("world_stats", ("tournament", "world")),
    "product_series": Report("product_stats", ("product",), ("trading_price",), PRODUCT_METRICS),
    "agent_type_series": Report("agent_stats", ("type",), AGENT_STAT_COLUMNS, AGENT_STAT_COLUMNS, ("name",)),
    "agent_series": Report("agent_stats", ("name",), ("balance", "score"), AGENT_STAT_COLUMNS, ("name",)),
    "trade_series_world": _trades(("tournament", "world")),
    "trade_series_type_pair": _trades(("agent_type",)),
    "trade_series_agent_pair": _trades(("agent",)),
    "trade_series_product": _trades(("product",)),
    "trade_series_seller": _trades(("seller",), ("seller",)),
    "trade_series_buyer": _trades(("buyer",), ("buyer",)),
    "trade_series_seller_type": _trades(("seller_type",), ("seller",)),
    "trade_series_buyer_type": _trades(("buyer_type",), ("buyer",)),
}
# The reports that compare tournaments.
TOURNAMENT_REPORTS = (
    "world_series", "product_series", "agent_type_series", "trade_series_seller_type", "trade_series_buyer_type",
    "trade_series_product",
)


def report_rows(table: Tables, name: str, selection: Selection) -> tuple[DataFrame, list[str] | None]:
    """The rows that a report averages, and its metric columns; None if the rows have columns metric and value."""
    report = REPORTS[name]
    rows = selection.restrict(table(report.source))
    if report.possible is None:
        if selection.metrics is not None:
            rows = rows.where(F.col("metric").isin(list(selection.metrics)))
        return rows, None

    if report.parties:
        agents = select_agents(table("agents"), selection.types, selection.agents, selection.include_default)
        if len(report.parties) == 2:
            rows = with_pair_labels(filter_participants(rows, agents))
        else:
            party = report.parties[0]
            if report.source == "contract_stats":
                rows = rollup_by_party(rows, party).withColumnsRenamed({"party": party, "party_type": f"{party}_type"})
            chosen = agents.select("tournament", "world", F.col("name").alias(party)).distinct()
            rows = rows.join(chosen, ["tournament", "world", party], "left_semi")
    if report.source == "agent_stats":
        rows = bankruptcy_as_rate(rows)
    metrics = list(report.metrics) if selection.metrics is None else [m for m in report.possible if m in selection.metrics]
    if not metrics:
        return rows.where(F.lit(False)), list(report.possible[:1])
    if selection.active_only and report.source == "contract_stats":
        rows = drop_inactive(rows, metrics)
    return rows, metrics


def _bands(rows: DataFrame, group: Sequence[str], metrics: list[str] | None) -> DataFrame:
    if metrics is None:
        return band(rows, [*group, "metric"])
    # One world or one pair of agents has few rows at each point in time.
    return metric_bands(rows, group, metrics, small_groups=not {"world", "agent"}.isdisjoint(group))


def report(table: Tables, name: str, selection: Selection = Selection()) -> DataFrame:
    """Mean and band of each metric.  Columns: the report's series, x, metric, n, mean, ci_lo, ci_hi."""
    rows, metrics = report_rows(table, name, selection)
    return _bands(rows, [*REPORTS[name].series, selection.x], metrics)


def tournament_reports(
    table: Tables, selection: Selection = Selection(), names: Sequence[str] = TOURNAMENT_REPORTS
) -> DataFrame:
    """Several reports of every tournament, each as if only that tournament's worlds existed.

    A table that several reports read is computed once and stored in the work folder.
    Columns: tournament, report, series, metric, x, n, mean, ci_lo, ci_hi.
    """
    uses = Counter(REPORTS[name].source for name in names)
    several = {source: table(source) for source, n in uses.items() if n > 1}
    kept = {source: written(rows, fresh_folder(rows.sparkSession, source)) for source, rows in several.items()}

    def one(name: str) -> DataFrame:
        rows, metrics = report_rows(lambda source: kept[source] if source in kept else table(source), name, selection)
        series = REPORTS[name].series[-1]
        return _bands(rows, list(dict.fromkeys(["tournament", series, selection.x])), metrics).select(
            "tournament", F.lit(name).alias("report"), F.col(series).cast("string").alias("series"), "metric",
            F.col(selection.x).cast("double").alias("x"), "n", "mean", "ci_lo", "ci_hi",
        )

    return reduce(DataFrame.unionByName, map(one, names))
