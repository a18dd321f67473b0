"""Reading and writing the shop tables: typed Parquet scans, tab-delimited text, and table reports."""
