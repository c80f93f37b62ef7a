"""Column expressions: every function takes and returns Spark ``Column``s."""

from hubrisk.functions.labels import (
    airport_city,
    airport_name,
    carrier_name,
    lookup,
    risk_class,
)
from hubrisk.functions.times import (
    date_key,
    date_parts,
    epoch_seconds,
    hour_start,
    minutes_between,
    month_start,
    parse_time,
    valid_time_text,
    weekday_name,
    within_band,
)

__all__ = [
    "airport_city",
    "airport_name",
    "carrier_name",
    "date_key",
    "date_parts",
    "epoch_seconds",
    "hour_start",
    "lookup",
    "minutes_between",
    "month_start",
    "parse_time",
    "risk_class",
    "valid_time_text",
    "weekday_name",
    "within_band",
]
