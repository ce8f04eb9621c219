WITH L AS (
  SELECT regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS source_date, currency,
         upper(lower(regexp_replace(currency, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'))) AS norm
  FROM ledger_entries
)
SELECT source_date, norm AS currency, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT currency) AS BIGINT) AS spellings,
       CAST(COUNT(*) FILTER (WHERE currency <> norm) AS BIGINT) AS nonstandard_rows
FROM L GROUP BY 1, 2 ORDER BY 1, 2
