"""Readers for the telemetry tables and landing folders."""

from zonewise.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
