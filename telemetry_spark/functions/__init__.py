"""Column expressions shared by the operators (all JVM-side built-ins)."""

from telemetry_spark.functions.numeric import (
    double_total,
    exact,
    exact_total,
    fine_part,
    micro_units,
    nan_to_null,
    reading_totals,
    round_half_up,
    rounded_mean,
    rounded_total,
    usable,
)
from telemetry_spark.functions.text import (
    strip_ws,
    blank_to_null,
    well_pattern_match,
    well_id,
    starts_with_digit,
)
from telemetry_spark.functions.time import time_bucket, bound_literal, in_time_range

__all__ = [
    "nan_to_null",
    "exact",
    "exact_total",
    "double_total",
    "reading_totals",
    "fine_part",
    "usable",
    "micro_units",
    "rounded_mean",
    "rounded_total",
    "round_half_up",
    "strip_ws",
    "blank_to_null",
    "well_pattern_match",
    "well_id",
    "starts_with_digit",
    "time_bucket",
    "bound_literal",
    "in_time_range",
]
