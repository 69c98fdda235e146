"""Inputs: explicit schemas for the chart tables, readers and the SQL scan."""

from tilecast.sources.tables import SCHEMAS, ChartTables, read_table
from tilecast.sources.query import scan_query

__all__ = ["SCHEMAS", "ChartTables", "read_table", "scan_query"]
