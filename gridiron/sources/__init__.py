"""Sources and sinks: declared schemas, Parquet, CSV and JSON readers and writers."""
