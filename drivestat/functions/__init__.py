"""Column expressions. All are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM."""

from drivestat.functions.brand import brand_of
from drivestat.functions.dates import base_name, file_date_of, month_start
from drivestat.functions.text import empty_to_null, failure_is_bad, parse_int32

__all__ = [
    "base_name",
    "brand_of",
    "empty_to_null",
    "failure_is_bad",
    "file_date_of",
    "month_start",
    "parse_int32",
]
