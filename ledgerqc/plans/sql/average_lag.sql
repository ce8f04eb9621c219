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
), T AS (
  SELECT entry_id, MIN(d) AS first_seen, MAX(d) AS last_seen,
         CAST(date_diff('day', MIN(d), MAX(d)) AS BIGINT) AS lag_days
  FROM LD WHERE entry_id IN (SELECT entry_id FROM DK) GROUP BY entry_id
)
SELECT COALESCE(AVG(lag_days), 0.0) AS average_lag_days FROM T
