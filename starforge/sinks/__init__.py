"""Table sinks: Parquet folders, catalog databases and relational databases."""
