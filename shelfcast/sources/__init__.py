"""Readers and writers of the raw log and of the stage tables."""

from shelfcast.sources.tables import (
    RAW_COLUMNS,
    StageStore,
    read_table,
    read_transactions,
    table_path,
    work_root,
)

__all__ = [
    "RAW_COLUMNS",
    "StageStore",
    "read_table",
    "read_transactions",
    "table_path",
    "work_root",
]
