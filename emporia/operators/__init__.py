"""DataFrame operators: reports, integrity checks, keys, changes, inserts, batches and generators.

Operators take DataFrames and return DataFrames. Changes are pure: they return a table's next state
and leave writing to the caller, because a Parquet table cannot be updated in place.
"""
