"""Data sources and sinks: explicit schemas, Parquet tables, article folders and raw poll payloads."""
