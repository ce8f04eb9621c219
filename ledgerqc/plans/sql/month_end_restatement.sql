WITH moments AS (
  SELECT DISTINCT CAST(date_trunc('month', posted_at) AS DATE) AS month,
         date_trunc('month', posted_at) + INTERVAL 1 MONTH AS moment FROM ledger_entries WHERE posted_at IS NOT NULL
), numbered AS (
  SELECT l.entry_id, l.account_id, l.posted_at, l.file_path, f.delivered_at, l.p AS pos,
         CASE l.direction WHEN 'C' THEN l.amount WHEN 'D' THEN -l.amount END AS signed,
         TRY_CAST(regexp_extract(l.file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d
  FROM (SELECT *, row_number() OVER () AS p FROM ledger_entries) l LEFT JOIN delivery_files f USING (file_path)
), states AS (
  SELECT m.month, n.* FROM moments m JOIN numbered n ON n.delivered_at IS NULL OR n.delivered_at < m.moment
  UNION ALL SELECT NULL, n.* FROM numbered n
), kept AS (
  SELECT * FROM states
  QUALIFY entry_id IS NULL
    OR row_number() OVER (PARTITION BY month, entry_id ORDER BY d DESC NULLS LAST, file_path DESC, pos DESC) = 1
), closed AS (
  SELECT month, account_id, sum(signed) AS total FROM kept
  WHERE month = date_trunc('month', posted_at) GROUP BY ALL
), present AS (
  SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, account_id, sum(signed) AS total FROM kept
  WHERE month IS NULL AND posted_at IS NOT NULL GROUP BY ALL
)
SELECT month, account_id, CAST(coalesce(c.total, 0) AS DECIMAL(28,2)) AS closed_total,
       CAST(coalesce(p.total, 0) AS DECIMAL(28,2)) AS current_total,
       CAST(coalesce(p.total, 0) - coalesce(c.total, 0) AS DECIMAL(28,2)) AS difference
FROM closed c FULL JOIN present p USING (month, account_id) WHERE coalesce(c.total, 0) <> coalesce(p.total, 0)
