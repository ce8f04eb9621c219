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
), E AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id, account_id, counterparty_id, entry_type, direction, amount, currency, posted_at, value_date, branch_code, channel, reference, narrative, status, reversal_of, tags
                               ORDER BY d ASC NULLS LAST, filename ASC, pos ASC) AS rv
  FROM LD WHERE entry_id IS NOT NULL
)
SELECT entry_id, account_id, counterparty_id, entry_type, direction, amount, currency, posted_at, value_date, branch_code, channel, reference, narrative, status, reversal_of, tags, filename, source_date FROM E WHERE rv = 1
UNION ALL
SELECT entry_id, account_id, counterparty_id, entry_type, direction, amount, currency, posted_at, value_date, branch_code, channel, reference, narrative, status, reversal_of, tags, filename, source_date FROM L WHERE entry_id IS NULL
