"""Column expressions shared by the jobs. All are native Spark expressions,
so they run inside whole-stage code generation; none is a Python UDF."""

from quayside.functions.text import (
    NULL_TOKENS,
    WHITESPACE,
    clean_workbook_text,
    nullify_tokens,
    rstrip_blanks,
    strip_ws,
    underscored,
)
from quayside.functions.time import (
    cut_to_seconds,
    elapsed_hours,
    elapsed_seconds,
    hour_boundaries,
    month_id,
    parse_timestamp,
    repair_out_of_range,
)
from quayside.functions.numbers import digit_count, parse_decimal, parse_integer

__all__ = [
    "NULL_TOKENS",
    "WHITESPACE",
    "clean_workbook_text",
    "nullify_tokens",
    "rstrip_blanks",
    "strip_ws",
    "underscored",
    "cut_to_seconds",
    "elapsed_hours",
    "elapsed_seconds",
    "hour_boundaries",
    "month_id",
    "parse_timestamp",
    "repair_out_of_range",
    "digit_count",
    "parse_decimal",
    "parse_integer",
]
