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
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(DISTINCT entry_id) + MAX(CASE WHEN entry_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS kept_rows,
       CAST(COUNT(*) - COUNT(DISTINCT entry_id) - MAX(CASE WHEN entry_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS removed_rows
FROM L
