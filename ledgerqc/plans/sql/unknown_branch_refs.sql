WITH R AS (
  SELECT upper(lower(regexp_replace(branch_code, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'))) AS branch_code,
         branch_code AS raw
  FROM ledger_entries WHERE branch_code IS NOT NULL
), K AS (
  SELECT DISTINCT upper(lower(regexp_replace(branch_code, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g'))) AS branch_code
  FROM branches
)
SELECT branch_code, CAST(COUNT(DISTINCT raw) AS BIGINT) AS raw_spellings, CAST(COUNT(*) AS BIGINT) AS row_count
FROM R WHERE branch_code NOT IN (SELECT branch_code FROM K) GROUP BY branch_code
