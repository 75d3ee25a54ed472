"""Column expressions shared by the operators and jobs."""

from sluice.functions.names import quote, col

__all__ = ["quote", "col"]
