"""Writers: guarded table overwrite and delimited text output."""

from adwarehouse.sinks.tables import MissingTableError, SchemaMismatchError, overwrite_table, overwrite_tables
from adwarehouse.sinks.text import split_for_export, to_lines, write_lines

__all__ = [
    "MissingTableError",
    "SchemaMismatchError",
    "overwrite_table",
    "overwrite_tables",
    "split_for_export",
    "to_lines",
    "write_lines",
]
