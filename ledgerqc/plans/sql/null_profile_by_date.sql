WITH numbered AS (
  SELECT *, row_number() OVER () AS pos FROM ledger_entries
), L AS (
  SELECT * EXCLUDE (file_path, pos), file_path AS filename,
         regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS source_date, pos
  FROM numbered
), LD AS (
  SELECT *, TRY_CAST(source_date AS DATE) AS d FROM L
), DK AS (
  SELECT entry_id, COUNT(*) AS n FROM L WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING COUNT(*) >= 2
)
SELECT source_date, 'entry_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE entry_id IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'account_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'counterparty_id' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE counterparty_id IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'entry_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE entry_type IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'direction' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE direction IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'amount' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'currency' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'posted_at' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE posted_at IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'value_date' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE value_date IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'branch_code' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE branch_code IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'channel' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'reference' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE reference IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'narrative' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE narrative IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'status' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'reversal_of' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE reversal_of IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
UNION ALL
SELECT source_date, 'tags' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) FILTER (WHERE tags IS NULL) AS BIGINT) AS null_count FROM L GROUP BY source_date
