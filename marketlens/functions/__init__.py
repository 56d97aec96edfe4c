"""Native column expressions shared by the analyses."""

from marketlens.functions.numeric import money_sum, ratio, round_share_half_up
from marketlens.functions.time import (
    age_hours,
    elapsed_days,
    elapsed_hours,
    month_start,
    period_start,
    weekday_name,
    weekday_number,
    whole_days,
)

__all__ = [
    "age_hours",
    "elapsed_days",
    "elapsed_hours",
    "money_sum",
    "month_start",
    "period_start",
    "ratio",
    "round_share_half_up",
    "weekday_name",
    "weekday_number",
    "whole_days",
]
