"""Readers: catalog tables, object-store versions and gzip log trees."""

from runlens.sources.tables import read_table, register_tables, scan

__all__ = ["read_table", "register_tables", "scan"]
