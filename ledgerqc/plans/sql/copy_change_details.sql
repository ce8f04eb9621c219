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
  SELECT LD.*, row_number() OVER (PARTITION BY LD.entry_id ORDER BY d ASC NULLS LAST, filename ASC, pos ASC) AS rn
  FROM LD JOIN DK USING (entry_id)
), O AS (SELECT * FROM R WHERE rn = 1), C AS (
  SELECT R.entry_id, R.filename, R.source_date, O.filename AS original_filename, O.source_date AS original_source_date,
         (R.account_id IS DISTINCT FROM O.account_id) AS x_account_id,
         (R.counterparty_id IS DISTINCT FROM O.counterparty_id) AS x_counterparty_id,
         (R.entry_type IS DISTINCT FROM O.entry_type) AS x_entry_type,
         (R.direction IS DISTINCT FROM O.direction) AS x_direction,
         (R.amount IS DISTINCT FROM O.amount) AS x_amount,
         (R.currency IS DISTINCT FROM O.currency) AS x_currency,
         (R.posted_at IS DISTINCT FROM O.posted_at) AS x_posted_at,
         (R.value_date IS DISTINCT FROM O.value_date) AS x_value_date,
         (R.branch_code IS DISTINCT FROM O.branch_code) AS x_branch_code,
         (R.channel IS DISTINCT FROM O.channel) AS x_channel,
         (R.reference IS DISTINCT FROM O.reference) AS x_reference,
         (R.narrative IS DISTINCT FROM O.narrative) AS x_narrative,
         (R.status IS DISTINCT FROM O.status) AS x_status,
         (R.reversal_of IS DISTINCT FROM O.reversal_of) AS x_reversal_of,
         (R.tags IS DISTINCT FROM O.tags) AS x_tags
  FROM R JOIN O USING (entry_id) WHERE R.rn > 1
)
SELECT entry_id, filename, source_date, original_filename, original_source_date,
       NOT (x_account_id OR x_counterparty_id OR x_entry_type OR x_direction OR x_amount OR x_currency OR x_posted_at OR x_value_date OR x_branch_code OR x_channel OR x_reference OR x_narrative OR x_status OR x_reversal_of OR x_tags) AS exact,
       list_filter([CASE WHEN x_account_id THEN 'account_id' END, CASE WHEN x_amount THEN 'amount' END, CASE WHEN x_branch_code THEN 'branch_code' END, CASE WHEN x_channel THEN 'channel' END, CASE WHEN x_counterparty_id THEN 'counterparty_id' END, CASE WHEN x_currency THEN 'currency' END, CASE WHEN x_direction THEN 'direction' END, CASE WHEN x_entry_type THEN 'entry_type' END, CASE WHEN x_narrative THEN 'narrative' END, CASE WHEN x_posted_at THEN 'posted_at' END, CASE WHEN x_reference THEN 'reference' END, CASE WHEN x_reversal_of THEN 'reversal_of' END, CASE WHEN x_status THEN 'status' END, CASE WHEN x_tags THEN 'tags' END, CASE WHEN x_value_date THEN 'value_date' END], lambda x: x IS NOT NULL) AS changed_columns
FROM C
