"""Data sources and sinks: Parquet directories, text exports and JDBC databases."""
