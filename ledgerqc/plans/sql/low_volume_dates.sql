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
), C AS (SELECT source_date, COUNT(*) AS row_count FROM L GROUP BY source_date),
M AS (SELECT CAST(median(row_count) AS DOUBLE) AS median_row_count FROM C)
SELECT source_date, CAST(row_count AS BIGINT) AS row_count, median_row_count FROM C, M
WHERE row_count < 0.5 * median_row_count ORDER BY source_date
