WITH numbered AS (
  SELECT *, row_number() OVER () AS pos, TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d
  FROM ledger_entries WHERE entry_id IS NOT NULL
), later AS (
  SELECT * FROM numbered
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY d DESC NULLS LAST, file_path DESC, pos DESC) = 1
), earlier AS (
  SELECT * FROM numbered
  WHERE file_path NOT IN (SELECT file_path FROM delivery_files WHERE delivered_at >= TIMESTAMP '2024-03-15 00:00:00')
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY d DESC NULLS LAST, file_path DESC, pos DESC) = 1
), compared AS (
  SELECT l.* EXCLUDE (file_path, pos, d), l.file_path AS filename,
    CASE WHEN e.entry_id IS NULL THEN 'insert' ELSE 'update' END AS change,
    CASE WHEN e.entry_id IS NULL THEN [] ELSE list_sort(list_filter([
      CASE WHEN l.account_id IS DISTINCT FROM e.account_id THEN 'account_id' END,
      CASE WHEN l.counterparty_id IS DISTINCT FROM e.counterparty_id THEN 'counterparty_id' END,
      CASE WHEN l.entry_type IS DISTINCT FROM e.entry_type THEN 'entry_type' END,
      CASE WHEN l.direction IS DISTINCT FROM e.direction THEN 'direction' END,
      CASE WHEN l.amount IS DISTINCT FROM e.amount THEN 'amount' END,
      CASE WHEN l.currency IS DISTINCT FROM e.currency THEN 'currency' END,
      CASE WHEN l.posted_at IS DISTINCT FROM e.posted_at THEN 'posted_at' END,
      CASE WHEN l.value_date IS DISTINCT FROM e.value_date THEN 'value_date' END,
      CASE WHEN l.branch_code IS DISTINCT FROM e.branch_code THEN 'branch_code' END,
      CASE WHEN l.channel IS DISTINCT FROM e.channel THEN 'channel' END,
      CASE WHEN l.reference IS DISTINCT FROM e.reference THEN 'reference' END,
      CASE WHEN l.narrative IS DISTINCT FROM e.narrative THEN 'narrative' END,
      CASE WHEN l.status IS DISTINCT FROM e.status THEN 'status' END,
      CASE WHEN l.reversal_of IS DISTINCT FROM e.reversal_of THEN 'reversal_of' END,
      CASE WHEN l.tags IS DISTINCT FROM e.tags THEN 'tags' END
    ], lambda name: name IS NOT NULL)) END AS changed_columns
  FROM later l LEFT JOIN earlier e USING (entry_id)
)
SELECT * FROM compared WHERE change = 'insert' OR len(changed_columns) > 0
