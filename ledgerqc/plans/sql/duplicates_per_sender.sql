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
), R AS (
  SELECT LD.*, row_number() OVER (PARTITION BY entry_id ORDER BY d ASC NULLS LAST, filename ASC, pos ASC) AS rn,
         entry_id IN (SELECT entry_id FROM DK) AS dup
  FROM LD
)
SELECT m.sender, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE dup) AS BIGINT) AS duplicate_rows,
       CAST(COUNT(*) FILTER (WHERE dup AND rn > 1) AS BIGINT) AS later_copies
FROM R LEFT JOIN delivery_files m ON m.file_path = R.filename GROUP BY m.sender
