"""Writers: the combined Parquet export and the JSON duplicate report."""

from ledgerqc.sinks.parquet import export_parquet, export_with_metrics, paths_overlap
from ledgerqc.sinks.report import REPORT_FILE, report_dict, write_report

__all__ = ["REPORT_FILE", "export_parquet", "export_with_metrics", "paths_overlap", "report_dict", "write_report"]
