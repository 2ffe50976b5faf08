"""Column expressions shared by the operators."""

from .calendar import Grain, as_grain, label_week_of_month, period_label, period_start
from .numeric import compound_rate, finite_or_null, ratio, units_or_zero
from .text import clean_category, clean_upper, strip_edges

__all__ = [
    "Grain",
    "as_grain",
    "clean_category",
    "clean_upper",
    "compound_rate",
    "finite_or_null",
    "label_week_of_month",
    "period_label",
    "period_start",
    "ratio",
    "strip_edges",
    "units_or_zero",
]
