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
SELECT source_date, lower(regexp_replace(entry_type, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g')) AS entry_type,
       CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT entry_type) AS BIGINT) AS spellings
FROM L GROUP BY 1, 2 ORDER BY 1, 2
