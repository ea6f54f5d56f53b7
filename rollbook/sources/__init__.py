"""Readers for the feeds: landed tables, CSV exports and database views."""

from rollbook.sources.csv_files import (
    NA_TOKENS,
    latest_file,
    list_files,
    na_to_null,
    read_csv_history,
    read_csv_with_preamble,
    snake_case,
    value_from_path,
)
from rollbook.sources.landed import read_feed

__all__ = [
    "NA_TOKENS",
    "latest_file",
    "list_files",
    "na_to_null",
    "read_csv_history",
    "read_csv_with_preamble",
    "snake_case",
    "value_from_path",
    "read_feed",
]
