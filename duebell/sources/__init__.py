"""Readers for the circulation tables in Parquet or a relational database."""
