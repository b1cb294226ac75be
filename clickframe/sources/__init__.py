"""Sources and sinks: Parquet tables, typed CSV, the landed CSV feed and model storage."""
