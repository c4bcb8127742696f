"""Names and vocabularies of the simulation logs."""

# Lifecycle events of a contract, each recorded as the step it happened at.
EVENTS = ("delivery", "signed", "nullified", "concluded", "executed", "erred", "dropped", "breached")

# Per-event measures of the contract statistics.
MEASURES = ("quantity", "count", "unit_price", "total_price")

# Every per-event measure column of the contract statistics, event-major.
TRADE_METRICS = tuple(f"{e}_{m}" for e in EVENTS for m in MEASURES)

# Per-agent metrics stored in stats.csv as '<metric>_<agent>'.
AGENT_METRICS = (
    "balance",
    "productivity",
    "bankrupt",
    "score",
    "assets",
    "spot_market_loss",
    "spot_market_quantity",
)

# Inventory metrics stored in stats.csv as 'inventory_<agent>_<side>'.
INVENTORY_SIDES = ("input", "output")

# All per-agent metric names of the agent statistics table.
AGENT_STAT_COLUMNS = AGENT_METRICS + tuple(f"inventory_{s}" for s in INVENTORY_SIDES)

# Numeric agent metrics (everything but the bankrupt flag).
AGENT_NUMERIC_METRICS = tuple(m for m in AGENT_STAT_COLUMNS if m != "bankrupt")

# Per-product metrics stored in stats.csv as '<metric>_<product number>'.
PRODUCT_METRICS = ("trading_price", "sold_quantity", "unit_price")

# The two system parties at the ends of the supply chain.
SELLER = "SELLER"
BUYER = "BUYER"
SYSTEM_AGENTS = (SELLER, BUYER)
SYSTEM_TYPE = "System"

# Package prefix of the agent types that ship with the simulator.
BUILTIN_PREFIX = "factorysim."

# Config keys whose object value is hoisted into the config without a prefix.
NESTED_CONFIG_KEYS = ("world_params", "__exact_params", "info")

# Config keys dropped at every nesting level when configs are flattened.
IGNORED_CONFIG_KEYS = (
    "agent_types",
    "agent_params",
    "non_competitors",
    "non_competitor_params",
    "__dir_name",
    "name",
    "catalog_prices",
    "profiles",
    "exogenous_contracts",
    "active_lines",
    "input_processes",
    "output_processes",
    "expected_income",
    "expected_income_per_process",
    "expected_income_per_step",
    "expected_n_products",
    "input_quantities",
    "output_quantities",
    "product_prices",
    "process_inputs",
    "process_outputs",
    "profit_basis",
)

# Where archived logs used to live and where they are mounted now.
DEFAULT_PATH_MAP = (("/mnt/archive/simlogs", "/srv/simlogs"),)

# Default confidence level of the time-series bands, in percent.
BAND_LEVEL = 95

# Two-sided normal quantiles for the "normal" band method, by level.
NORMAL_Z = {80: 1.2815515655446004, 90: 1.6448536269514722, 95: 1.959963984540054, 99: 2.5758293035489004}
