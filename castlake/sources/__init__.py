"""Readers for the warehouse's raw inputs and stored tables."""

from castlake.sources.tables import RawTables, read_days

__all__ = ["RawTables", "read_days"]
