"""Column expressions shared by the operators."""

from tagcast.functions.columns import (clip, hours_to_steps, nan_to_null, parse_record_time,
                                       safe_ratio, stable_name)

__all__ = ["clip", "hours_to_steps", "nan_to_null", "parse_record_time", "safe_ratio",
           "stable_name"]
