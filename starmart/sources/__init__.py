"""Readers and writers: warehouse tables, raw CSV drops, JDBC and Parquet sinks."""
