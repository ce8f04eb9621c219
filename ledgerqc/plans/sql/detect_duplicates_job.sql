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
  SELECT source_date, CAST(COUNT(*) AS BIGINT) AS duplicate_rows FROM L
  WHERE entry_id IN (SELECT entry_id FROM DK) GROUP BY source_date
)
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(DISTINCT entry_id) AS BIGINT) AS unique_ids,
       CAST(COUNT(*) - COUNT(DISTINCT entry_id) AS BIGINT) AS duplicate_rows,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE CAST(COUNT(*) - COUNT(DISTINCT entry_id) AS DOUBLE) * 100.0 / CAST(COUNT(*) AS DOUBLE) END AS duplicate_rate_pct,
       COALESCE((SELECT source_date FROM P ORDER BY duplicate_rows DESC, source_date ASC LIMIT 1), 'none') AS most_affected_date
FROM L
