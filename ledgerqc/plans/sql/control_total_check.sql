WITH A AS (
  SELECT file_path, COUNT(*) AS n FROM (
    SELECT file_path FROM ledger_entries UNION ALL SELECT file_path FROM legacy_entries
  ) GROUP BY file_path
)
SELECT COALESCE(m.file_path, a.file_path) AS file_path,
       CAST(m.declared_rows AS BIGINT) AS declared_rows,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS actual_rows,
       CASE WHEN m.file_path IS NULL THEN 'unlisted'
            WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN m.declared_rows = COALESCE(a.n, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM delivery_files m FULL OUTER JOIN A a ON m.file_path = a.file_path
