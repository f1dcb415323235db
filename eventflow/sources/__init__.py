"""Readers: Parquet tables, text files, declared CSV tables, message-queue records, catalogs and generators."""
