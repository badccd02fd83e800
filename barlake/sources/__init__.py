"""Reading and writing tables: typed Parquet scans, CSV seeds and the table store."""
