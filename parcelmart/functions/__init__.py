"""Column-expression helpers: zone-free time arithmetic, loud parsing, exact rounding, text."""
from .numeric import ratio_half_away
from .parse import (long_or_fail, money_or_fail, optional_long, optional_timestamp, parse_or_fail,
                    timestamp_or_fail)
from .text import CASE_ACCENT_BLIND, blank_to_null, blind, status_is, trim_spaces
from .time import (day_key, elapsed_seconds, month_key, month_start_text, months_between_month_starts,
                   truncating_div, whole_days, whole_hours)

__all__ = [
    "CASE_ACCENT_BLIND", "blank_to_null", "blind", "day_key", "elapsed_seconds",
    "long_or_fail", "money_or_fail", "month_key", "month_start_text", "months_between_month_starts",
    "optional_long", "optional_timestamp", "parse_or_fail", "ratio_half_away", "status_is",
    "timestamp_or_fail", "trim_spaces", "truncating_div", "whole_days", "whole_hours",
]
