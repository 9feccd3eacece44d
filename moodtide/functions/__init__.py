"""Column expressions shared by the operators (JVM-side, codegen friendly)."""

from moodtide.functions.columns import (
    compose_text,
    first_chars,
    floor_to_hour,
    hour_label,
    label_to_score,
    nan_to_null,
    safe_ratio_minus_one,
    search_text,
    search_term_pattern,
    sign,
    utc_date,
    utc_month,
)

__all__ = [
    "compose_text",
    "first_chars",
    "floor_to_hour",
    "hour_label",
    "label_to_score",
    "nan_to_null",
    "safe_ratio_minus_one",
    "search_text",
    "search_term_pattern",
    "sign",
    "utc_date",
    "utc_month",
]
