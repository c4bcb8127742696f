"""Per-step statistics from each world's stats.csv.

Every stats file has its own header, so one multi-file CSV read would put
values under the wrong names.  Instead the header line of each file is turned
into a small *plan*: for each agent the positions of its metric columns, for
each product the positions of its three columns, and the positions of the
world metrics.  The plan is joined once to the data lines of its world, and
each line is read by position.  No wide pivot is needed, and the only shuffle
of the (large) data lines is that join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradescope.constants import AGENT_METRICS, AGENT_STAT_COLUMNS, INVENTORY_SIDES, PRODUCT_METRICS
from tradescope.functions.columns import cell_flag, cell_number, parent_folder, relative_time

_PRODUCT_COLUMN = r"^(" + "|".join(PRODUCT_METRICS) + r")_([0-9]+)$"


def _header_names(stats_lines: DataFrame, context: DataFrame) -> DataFrame:
    """Header names of each valid world's stats file.  Columns: folder, pos, column."""
    headers = stats_lines.where(F.col("line_no") == 0).join(
        context.select("folder", F.col("stats_file").alias("file_path")), "file_path"
    )
    return headers.select("folder", F.posexplode(F.split("line", ",")).alias("pos", "column")).where(
        F.col("pos") > 0
    )


def _expected_agent_columns(roster: DataFrame) -> DataFrame:
    """Column name of each metric of each agents.json entry.  Columns: folder, name, metric, column."""
    plain = [F.struct(F.lit(m).alias("metric"), F.lit(f"{m}_").alias("pre"), F.lit("").alias("post")) for m in AGENT_METRICS]
    inventory = [
        F.struct(F.lit(f"inventory_{s}").alias("metric"), F.lit("inventory_").alias("pre"), F.lit(f"_{s}").alias("post"))
        for s in INVENTORY_SIDES
    ]
    shapes = roster.select("folder", "name", F.explode(F.array(*plain, *inventory)).alias("m"))
    return shapes.select(
        "folder", "name", F.col("m.metric").alias("metric"), F.concat("m.pre", "name", "m.post").alias("column")
    )


def stats_plan(stats_lines: DataFrame, context: DataFrame, roster: DataFrame, agents: DataFrame) -> DataFrame:
    """One row per valid world: how to read each of its stats lines.

    ``roster`` lists every agents.json entry (system parties included), used to
    tell world metrics from agent columns; ``agents`` lists the non-system
    agents that get rows, in agents.json order.
    Columns: folder, tournament, world, n_steps, agent_cols, product_cols, metric_cols.
    """
    names = _header_names(stats_lines, context)
    expected = _expected_agent_columns(roster)
    matched = names.join(expected, ["folder", "column"])
    positions = matched.groupBy("folder", "name").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("pos"))).alias(m) for m in AGENT_STAT_COLUMNS]
    )
    agent_cols = (
        agents.select("folder", "name", "type", "agent_ord")
        .join(positions, ["folder", "name"], "left")
        .groupBy("folder")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("agent_ord", "name", "type", *AGENT_STAT_COLUMNS))
            ).alias("agent_cols")
        )
    )
    product_names = names.where(F.col("column").rlike(_PRODUCT_COLUMN)).select(
        "folder",
        "pos",
        F.regexp_extract("column", _PRODUCT_COLUMN, 1).alias("metric"),
        F.regexp_extract("column", _PRODUCT_COLUMN, 2).cast("int").alias("product"),
    )
    product_cols = (
        product_names.groupBy("folder", "product")
        .agg(*[F.max(F.when(F.col("metric") == m, F.col("pos"))).alias(m) for m in PRODUCT_METRICS])
        .groupBy("folder")
        .agg(F.array_sort(F.collect_list(F.struct("product", *PRODUCT_METRICS))).alias("product_cols"))
    )
    metric_cols = (
        names.join(expected.select("folder", "column"), ["folder", "column"], "left_anti")
        .where(~F.col("column").rlike(_PRODUCT_COLUMN))
        .groupBy("folder")
        .agg(F.array_sort(F.collect_list(F.struct("pos", F.col("column").alias("metric")))).alias("metric_cols"))
    )
    return (
        context.select("folder", "tournament", "world", "n_steps")
        .join(agent_cols, "folder", "left")
        .join(product_cols, "folder", "left")
        .join(metric_cols, "folder", "left")
    )


def stats_rows(stats_lines: DataFrame, plan: DataFrame) -> DataFrame:
    """Data lines of valid worlds split into cells, one row per (world, step).

    A step written on several (identical) lines is kept once.
    Columns: folder, tournament, world, n_steps, step, relative_time, cells, agent_cols, product_cols,
    metric_cols.
    """
    # A world has one line per step (at most a hundred or so), so hashing the
    # lines by folder keeps each world whole in one task without skew.  The
    # join, the de-duplication and the per-agent window below then all reuse
    # this one shuffle.
    lines = (
        stats_lines.where((F.col("line_no") > 0) & F.col("file_path").endswith("/stats.csv"))
        .select(
            parent_folder(F.col("file_path")).alias("folder"),
            F.substring_index("line", ",", 1).try_cast("int").alias("step"),
            "line",
        )
        .where(F.col("step").isNotNull())
        .repartition("folder")
    )
    joined = lines.join(plan, "folder")
    deduped = joined.dropDuplicates(["folder", "step"])
    return deduped.select(
        "folder", "tournament", "world", "n_steps", "step",
        relative_time(F.col("step"), F.col("n_steps")).alias("relative_time"),
        F.split("line", ",").alias("cells"),
        "agent_cols", "product_cols", "metric_cols",
    )


def _cell(cells: Column, pos: Column) -> Column:
    return F.get(cells, pos)


def agent_metrics(rows: DataFrame) -> DataFrame:
    """Per agent and step, the agent's metrics read by position.

    Columns: folder, tournament, world, name, type, agent_ord, step, relative_time, and the nine metrics.
    """
    cells = F.col("cells")

    def read(a: Column) -> Column:
        fields = [a["agent_ord"].alias("agent_ord"), a["name"].alias("name"), a["type"].alias("type")]
        for m in AGENT_STAT_COLUMNS:
            raw = _cell(cells, a[m])
            fields.append((cell_flag(raw) if m == "bankrupt" else cell_number(raw)).alias(m))
        return F.struct(*fields)

    exploded = rows.select(
        "folder", "tournament", "world", "step", "relative_time",
        F.explode(F.transform(F.coalesce(F.col("agent_cols"), F.array()), read)).alias("a"),
    )
    return exploded.select(
        "folder", "tournament", "world",
        F.col("a.name").alias("name"), F.col("a.type").alias("type"), F.col("a.agent_ord").alias("agent_ord"),
        "step", "relative_time",
        *[F.col(f"a.{m}").alias(m) for m in AGENT_STAT_COLUMNS],
    )


def last_lines(stats_lines: DataFrame) -> DataFrame:
    """Per stats file: its header line and its greatest-step line.

    Only one row per file (and per map task before the shuffle) is moved, so
    this is much cheaper than reading every line when only the end of each
    file is needed.  Works on a stream as well as on a table.
    Columns: file_path, header, step, line.
    """
    step = F.when(F.col("line_no") > 0, F.substring_index("line", ",", 1).try_cast("int"))
    return (
        stats_lines.where(F.col("file_path").endswith("/stats.csv"))
        .select("file_path", "line_no", "line", step.alias("step"))
        .groupBy("file_path")
        .agg(
            F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("header"),
            F.max("step").alias("step"),
            F.max_by(F.when(F.col("step").isNotNull(), F.col("line")), "step").alias("line"),
        )
    )


def cell_of(header: Column, line: Column, column: Column) -> Column:
    """The text cell under a header name on one line, null if the column is absent."""
    pos = F.array_position(F.split(header, ","), column)
    return F.when(pos > 0, F.get(F.split(line, ","), (pos - 1).cast("int")))


def final_scores(stats_lines: DataFrame, agents: DataFrame) -> DataFrame:
    """Each agent's score on its stats file's greatest-step line (an empty or 'nan' cell gives null).

    ``agents`` needs folder and name.  Columns: folder, name, final_score.
    """
    files = last_lines(stats_lines).where(F.col("step").isNotNull()).select(
        parent_folder(F.col("file_path")).alias("folder"), "header", "line"
    )
    rows = agents.select("folder", "name").join(files, "folder")
    score = cell_of(F.col("header"), F.col("line"), F.concat(F.lit("score_"), F.col("name")))
    return rows.select("folder", "name", cell_number(score).alias("final_score"))


AGENT_STATS_COLUMNS = (
    "tournament", "world", "name", "type", "step", "relative_time",
    *AGENT_STAT_COLUMNS,
    "final_score",
)


def build_agent_stats(metrics: DataFrame) -> DataFrame:
    """Agent metrics per step with the agent's final score.

    The final score is a window over the agent's own lines, which are already
    co-located with their world, so no further shuffle is needed.
    Columns: tournament, world, name, type, step, relative_time, nine metrics, final_score.
    """
    per_agent = Window.partitionBy("folder", "name")
    return metrics.withColumn("final_score", F.max_by("score", "step").over(per_agent)).select(
        *AGENT_STATS_COLUMNS
    )


def build_product_stats(rows: DataFrame) -> DataFrame:
    """Per product and step: trading price, sold quantity and unit price.

    Columns: tournament, world, product, step, relative_time, trading_price, sold_quantity, unit_price.
    """
    cells = F.col("cells")

    def read(p: Column) -> Column:
        return F.struct(p["product"].alias("product"), *[cell_number(_cell(cells, p[m])).alias(m) for m in PRODUCT_METRICS])

    exploded = rows.select(
        "tournament", "world", "step", "relative_time",
        F.explode(F.transform(F.coalesce(F.col("product_cols"), F.array()), read)).alias("p"),
    )
    return exploded.select(
        "tournament", "world", F.col("p.product").alias("product"), "step", "relative_time",
        *[F.col(f"p.{m}").alias(m) for m in PRODUCT_METRICS],
    )


def build_world_stats(rows: DataFrame) -> DataFrame:
    """Per step, every world-level metric in long form.

    Columns: tournament, world, step, relative_time, metric, value.
    """
    cells = F.col("cells")
    exploded = rows.select(
        "tournament", "world", "step", "relative_time",
        F.explode(
            F.transform(
                F.coalesce(F.col("metric_cols"), F.array()),
                lambda m: F.struct(m["metric"].alias("metric"), cell_number(_cell(cells, m["pos"])).alias("value")),
            )
        ).alias("m"),
    )
    return exploded.select("tournament", "world", "step", "relative_time", "m.metric", "m.value")


def product_summary(product_stats: DataFrame) -> DataFrame:
    """Per world and product: min, max, mean and sample deviation of each product metric over steps.

    Columns: tournament, world, product, then <metric>_{min,max,mean,std} for each product metric.
    """
    aggs = []
    for m in PRODUCT_METRICS:
        aggs += [
            F.min(m).alias(f"{m}_min"),
            F.max(m).alias(f"{m}_max"),
            F.avg(m).alias(f"{m}_mean"),
            F.stddev_samp(m).alias(f"{m}_std"),
        ]
    return product_stats.groupBy("tournament", "world", "product").agg(*aggs)
