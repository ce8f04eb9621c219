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
), P AS (
  SELECT source_date, CAST(COUNT(*) AS BIGINT) AS row_count,
         CAST(COUNT(DISTINCT entry_id) AS BIGINT) AS distinct_keys,
         CAST(COUNT(*) FILTER (WHERE entry_id IS NULL) AS BIGINT) AS null_keys,
         CAST(COUNT(*) FILTER (WHERE entry_id IN (SELECT entry_id FROM DK)) AS BIGINT) AS duplicate_rows
  FROM L GROUP BY source_date
), M AS (SELECT median(row_count) AS m FROM P)
SELECT source_date, row_count, distinct_keys, null_keys, duplicate_rows, row_count < 0.5 * m AS low_volume
FROM P, M ORDER BY source_date
