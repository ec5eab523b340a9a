"""Column expressions shared by the operators."""

from realtyflow.functions.intervals import edge, interval_index
from realtyflow.functions.numbers import decimal_comma_number, finite_or_null

__all__ = ["decimal_comma_number", "edge", "finite_or_null", "interval_index"]
