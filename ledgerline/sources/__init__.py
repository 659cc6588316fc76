"""Readers and writers: tables, raw JSON Lines files, Parquet outputs and metrics documents."""
