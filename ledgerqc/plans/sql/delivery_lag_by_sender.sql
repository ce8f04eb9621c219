WITH F AS (
  SELECT sender, delivered_at, TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d
  FROM delivery_files
)
SELECT sender, CAST(date_diff('day', d, CAST(delivered_at AS DATE)) AS BIGINT) AS delay_days,
       CAST(COUNT(*) AS BIGINT) AS file_count
FROM F WHERE d IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
