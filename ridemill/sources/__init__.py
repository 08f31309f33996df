"""Data sources and sinks: CSV and Parquet files, the data lake, the warehouse and databases."""
