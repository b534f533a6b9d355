"""Card-payment settlement and reconciliation on Spark DataFrames.

The library takes in stored-value card payments from terminal downloads,
totals them per merchant, pays merchants above a daily minimum, stamps the
paid transactions with a lodgement reference, keeps a run ledger that stops
double settlement, writes the fixed-width bank payment file and the printed
summary, and audits card balances.

Every operator is a function from DataFrames to a DataFrame; only the
pipelines in :mod:`tapsettle.plans` and the sinks touch storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
