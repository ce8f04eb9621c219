"""Readers: the delivery tree, flat delivery tables and per-file footers."""

from ledgerqc.sources.footers import file_footers, file_schemas, list_parquet_files
from ledgerqc.sources.tables import ledger_entries, ledger_from_table, read_table
from ledgerqc.sources.tree import load_ledger, scan_tree, with_source_date, without_position

__all__ = [
    "file_footers",
    "file_schemas",
    "ledger_entries",
    "ledger_from_table",
    "list_parquet_files",
    "load_ledger",
    "read_table",
    "scan_tree",
    "with_source_date",
    "without_position",
]
