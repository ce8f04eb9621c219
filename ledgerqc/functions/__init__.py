"""Column expressions shared by the operators: paths, dates, comparison, text."""

from ledgerqc.functions.compare import changed_columns, same_value
from ledgerqc.functions.paths import (
    DATE_IN_PATH,
    FILENAME,
    ROW_IN_FILE,
    SOURCE_DATE,
    date_text_from_path,
    decoded_path,
    parent_folder,
    path_sort_key,
    relative_to_root,
    valid_date,
)
from ledgerqc.functions.text import fold_text

__all__ = [
    "DATE_IN_PATH",
    "FILENAME",
    "ROW_IN_FILE",
    "SOURCE_DATE",
    "changed_columns",
    "date_text_from_path",
    "decoded_path",
    "fold_text",
    "parent_folder",
    "path_sort_key",
    "relative_to_root",
    "same_value",
    "valid_date",
]
