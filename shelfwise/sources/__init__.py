"""Reading the shop's exports and feeds, and the stored clean tables."""

from shelfwise.sources.exports import (
    EXPORT_FILES, RAW_COLUMNS, Exports, read_export, read_exports, read_feed, export_row_counts,
)
from shelfwise.sources.csv import read_csv_text, read_typed_books_csv
from shelfwise.sources.workspace import workspace_root, new_run_dir
from shelfwise.sources import warehouse

__all__ = [
    "EXPORT_FILES", "RAW_COLUMNS", "Exports", "read_export", "read_exports", "read_feed",
    "export_row_counts", "read_csv_text", "read_typed_books_csv", "workspace_root", "new_run_dir",
    "warehouse",
]
