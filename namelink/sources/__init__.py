"""Readers for the source tables: Parquet folders and JDBC."""

from namelink.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
