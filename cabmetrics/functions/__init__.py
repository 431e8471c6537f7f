"""Scalar column functions: pure Spark expressions, evaluated inside whole-stage codegen."""

from cabmetrics.functions.time import (
    GRAINS,
    bucket_start,
    duration_minutes,
    epoch_seconds,
    hour_of_day,
    month_first_day,
    pickup_date,
    truncate_to_second,
    year_month,
)
from cabmetrics.functions.codes import integer_id, payment_code_text
from cabmetrics.functions.version import IST_OFFSET_SECONDS, version_stamp

__all__ = [
    "GRAINS",
    "IST_OFFSET_SECONDS",
    "bucket_start",
    "duration_minutes",
    "epoch_seconds",
    "hour_of_day",
    "integer_id",
    "month_first_day",
    "payment_code_text",
    "pickup_date",
    "truncate_to_second",
    "version_stamp",
    "year_month",
]
