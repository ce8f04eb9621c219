WITH O AS (
  SELECT transaction_id AS entry_id, COUNT(*) AS legacy_rows,
         MIN(TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS first_legacy_date
  FROM legacy_entries WHERE transaction_id IS NOT NULL GROUP BY 1
), N AS (
  SELECT entry_id, COUNT(*) AS current_rows,
         MIN(TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)) AS first_current_date
  FROM ledger_entries WHERE entry_id IS NOT NULL GROUP BY 1
)
SELECT entry_id, CAST(legacy_rows AS BIGINT) AS legacy_rows, CAST(current_rows AS BIGINT) AS current_rows,
       first_legacy_date, first_current_date
FROM O JOIN N USING (entry_id)
