"""tradescope: Spark analytics for the logs of supply-chain market simulations.

The library compiles raw simulation log trees (file listings, JSON documents,
stats lines and event-log rows) into normalised tables and answers the
questions a market analyst asks of them -- trade volumes, quantity-weighted
prices, time series with confidence bands, trade networks, negotiation
traces, head-to-head scores -- as lazy Spark DataFrames.
"""

from tradescope.plans.compiler import LogCompiler
from tradescope.sources.logtables import LogTables

__all__ = ["LogCompiler", "LogTables"]
__version__ = "0.1.0"
