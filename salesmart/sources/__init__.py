"""Sources and sinks: Parquet raw tables, CSV landing folders, views and tables."""
