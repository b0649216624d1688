"""Column expressions and planning helpers shared by the jobs."""

from queuelens.functions.columns import (
    add_millis,
    code_points,
    deadline,
    floor_time,
    length_or_zero,
    micros_between,
    utc_micros,
    utc_timestamp,
    window_end,
)

__all__ = [
    "add_millis",
    "code_points",
    "deadline",
    "floor_time",
    "length_or_zero",
    "micros_between",
    "utc_micros",
    "utc_timestamp",
    "window_end",
]
