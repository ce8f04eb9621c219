WITH L AS (
  SELECT entry_id, file_path FROM ledger_entries
), DK AS (
  SELECT entry_id FROM L WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING COUNT(*) >= 2
), F AS (
  SELECT file_path, CAST(COUNT(*) AS BIGINT) AS row_count,
         CAST(COUNT(*) FILTER (WHERE entry_id IN (SELECT entry_id FROM DK)) AS BIGINT) AS duplicate_rows
  FROM L GROUP BY file_path
), M AS (
  SELECT file_path, sender, delivered_at,
         TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS folder_date
  FROM delivery_files
)
SELECT M.file_path AS filename, sender, folder_date, delivered_at,
       CAST(date_diff('day', folder_date, CAST(delivered_at AS DATE)) AS BIGINT) AS days_late, row_count, duplicate_rows
FROM M JOIN F USING (file_path)
WHERE date_diff('day', folder_date, CAST(delivered_at AS DATE)) >= 2
ORDER BY days_late DESC, filename
