"""Jobs: read stored tables, run operators, write next states to new folders.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``<table>.parquet`` for each
input, and returns a DataFrame. Jobs that change tables write the next state under a fresh folder
of the session's shared checkpoint directory and return what was written.
"""
