"""Readers with declared schemas, staging landing and table writers."""

from starmart.sources.tables import read_table, refresh_table
from starmart.sources.staging import land_staging, read_declared

__all__ = ["land_staging", "read_declared", "read_table", "refresh_table"]
