"""Column expressions and code tables."""

from castlake.functions import codes, columns

__all__ = ["codes", "columns"]
