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
), V AS (
  SELECT entry_id, filename, source_date, d AS valid_from,
         row_number() OVER w AS version_no, lead(d) OVER w AS valid_to
  FROM LD WHERE entry_id IS NOT NULL
  WINDOW w AS (PARTITION BY entry_id ORDER BY d ASC NULLS LAST, filename ASC, pos ASC)
)
SELECT entry_id, CAST(version_no AS BIGINT) AS version_no, filename, source_date, valid_from, valid_to FROM V
