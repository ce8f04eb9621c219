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
SELECT column_name, changed_copies FROM (
  SELECT 'account_id' AS column_name, CAST(COUNT(*) FILTER (WHERE x_account_id) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'counterparty_id' AS column_name, CAST(COUNT(*) FILTER (WHERE x_counterparty_id) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'entry_type' AS column_name, CAST(COUNT(*) FILTER (WHERE x_entry_type) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'direction' AS column_name, CAST(COUNT(*) FILTER (WHERE x_direction) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'amount' AS column_name, CAST(COUNT(*) FILTER (WHERE x_amount) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'currency' AS column_name, CAST(COUNT(*) FILTER (WHERE x_currency) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'posted_at' AS column_name, CAST(COUNT(*) FILTER (WHERE x_posted_at) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'value_date' AS column_name, CAST(COUNT(*) FILTER (WHERE x_value_date) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'branch_code' AS column_name, CAST(COUNT(*) FILTER (WHERE x_branch_code) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'channel' AS column_name, CAST(COUNT(*) FILTER (WHERE x_channel) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'reference' AS column_name, CAST(COUNT(*) FILTER (WHERE x_reference) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'narrative' AS column_name, CAST(COUNT(*) FILTER (WHERE x_narrative) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'status' AS column_name, CAST(COUNT(*) FILTER (WHERE x_status) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'reversal_of' AS column_name, CAST(COUNT(*) FILTER (WHERE x_reversal_of) AS BIGINT) AS changed_copies FROM C
  UNION ALL
  SELECT 'tags' AS column_name, CAST(COUNT(*) FILTER (WHERE x_tags) AS BIGINT) AS changed_copies FROM C
) WHERE changed_copies > 0
