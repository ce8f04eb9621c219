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
), K AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY d DESC NULLS LAST, filename DESC, pos DESC) AS rk FROM LD
), KEPT AS (SELECT * FROM K WHERE rk = 1 AND entry_id IS NOT NULL UNION ALL SELECT *, 1 FROM LD WHERE entry_id IS NULL)
SELECT account_id, CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COALESCE(SUM(amount) FILTER (WHERE direction = 'D'), 0) AS DECIMAL(28,2)) AS debit_total,
       CAST(COALESCE(SUM(amount) FILTER (WHERE direction = 'C'), 0) AS DECIMAL(28,2)) AS credit_total
FROM KEPT GROUP BY account_id
