"""Sources and sinks: Parquet tables, the catalog, landed CSV files and CSV export."""
