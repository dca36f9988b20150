"""Table sources and sinks: Parquet folders, CSV, JSON and a SQLite reader."""
