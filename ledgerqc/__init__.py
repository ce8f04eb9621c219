"""ledgerqc: data-quality checks for keyed records delivered as Parquet files in dated folders.

Reads a delivery tree as one DataFrame, tags each row with its file and
delivery date, checks schemas, missing keys and delivery volumes, measures how
often and how late records are re-sent, optionally keeps only the latest
version of each record, and writes a combined Parquet dataset and a JSON
duplicate report. Every step is a Spark job; nothing but small results reaches
the driver.
"""

__version__ = "0.1.0"
