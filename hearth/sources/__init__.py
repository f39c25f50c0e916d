"""Sources and sinks: Parquet tables, CSV files and landed extract lines."""
