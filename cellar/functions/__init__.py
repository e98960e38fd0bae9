"""Column expressions. Every function here returns a ``Column`` evaluated inside the JVM."""

from cellar.functions.text import (
    example_text,
    feature_text,
    group_text,
    is_digits,
    unwrap_list,
)
from cellar.functions.time import (
    date_prefix,
    date_to_epoch,
    day_bucket,
    horizon_flag,
    in_day_window,
    local_date,
    shift_days,
)
from cellar.functions.values import (
    cast_ids_and_values,
    fill_defaults,
    number_present,
    text_present,
)

__all__ = [
    "cast_ids_and_values",
    "date_prefix",
    "date_to_epoch",
    "day_bucket",
    "example_text",
    "feature_text",
    "fill_defaults",
    "group_text",
    "horizon_flag",
    "in_day_window",
    "is_digits",
    "local_date",
    "number_present",
    "shift_days",
    "text_present",
    "unwrap_list",
]
