"""Column expressions shared by the readers, writers and diagnostics."""

from adwarehouse.functions.fields import (
    field_count,
    join_fields,
    line_key,
    split_fields,
    strip_trailing,
    unsafe_for_line,
)

__all__ = [
    "field_count",
    "join_fields",
    "line_key",
    "split_fields",
    "strip_trailing",
    "unsafe_for_line",
]
