"""Sources and sinks: declared table schemas, metadata readers, delimited text and written tables."""

from .metadata import catalog_pv_tags, header_names, parse_lag_spec, resolve_tag_map, spec_lines
from .tables import read_historian, read_separator_log, read_table

__all__ = [
    "catalog_pv_tags",
    "header_names",
    "parse_lag_spec",
    "read_historian",
    "read_separator_log",
    "read_table",
    "resolve_tag_map",
    "spec_lines",
]
