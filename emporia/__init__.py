"""emporia: e-commerce reporting, maintenance, loading and data generation on Spark.

Every operator is a function from DataFrames to DataFrames built from the DataFrame API, so Catalyst
plans it and the work runs on executors. Jobs in :mod:`emporia.plans` read stored tables, run the
operators and write next states to new paths.
"""

__version__ = "0.1.0"
