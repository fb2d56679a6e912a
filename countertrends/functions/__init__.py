"""Column expressions shared by the jobs; all are built-in Spark functions."""

from countertrends.functions.calendar import month_start, week_label, week_start
from countertrends.functions.names import area_key, normalize_name
from countertrends.functions.parsing import int_or_zero, is_header_copy, report_day

__all__ = [
    "area_key",
    "int_or_zero",
    "is_header_copy",
    "month_start",
    "normalize_name",
    "report_day",
    "week_label",
    "week_start",
]
