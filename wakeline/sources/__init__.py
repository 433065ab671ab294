"""Data sources and sinks: raw recordings, table schemas and the Parquet store."""
