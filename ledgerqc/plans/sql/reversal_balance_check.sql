WITH RECURSIVE numbered AS (
  SELECT *, row_number() OVER () AS pos, TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d
  FROM ledger_entries
), latest AS (
  SELECT * FROM numbered WHERE entry_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY d DESC NULLS LAST, file_path DESC, pos DESC) = 1
), entries AS (
  SELECT entry_id, reversal_of, direction, amount FROM reversal_entries
  UNION ALL
  SELECT entry_id, reversal_of, direction, amount FROM latest WHERE entry_id NOT IN (SELECT entry_id FROM reversal_entries)
), walk AS (
  SELECT entry_id, reversal_of AS target, 1 AS steps FROM entries WHERE reversal_of IS NOT NULL
  UNION ALL
  SELECT w.entry_id, e.reversal_of, steps + 1 FROM walk w JOIN entries e ON e.entry_id = w.target
  WHERE e.reversal_of IS NOT NULL AND steps < 1000
), roots AS (
  SELECT entry_id, max_by(target, steps) AS root FROM walk GROUP BY entry_id HAVING max(steps) < 1000
), members AS (
  SELECT root, entry_id FROM roots UNION ALL SELECT DISTINCT root, root FROM roots
), summed AS (
  SELECT root, count(*) - 1 AS reversals,
    CASE WHEN bool_and(coalesce(e.amount IS NOT NULL AND e.direction IN ('C', 'D'), FALSE))
      THEN CAST(sum(CASE e.direction WHEN 'D' THEN e.amount ELSE -e.amount END) AS DECIMAL(28,2)) END AS net_amount
  FROM members m LEFT JOIN entries e USING (entry_id) GROUP BY root
)
SELECT root AS root_entry_id, reversals, e.amount AS original_amount, net_amount, net_amount = 0 AS balanced
FROM summed LEFT JOIN entries e ON e.entry_id = root
