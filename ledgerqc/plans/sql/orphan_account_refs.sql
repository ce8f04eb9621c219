SELECT column_name, account_ref, CAST(COUNT(*) AS BIGINT) AS row_count FROM (
  SELECT 'account_id' AS column_name, account_id AS account_ref FROM ledger_entries
  UNION ALL
  SELECT 'counterparty_id', counterparty_id FROM ledger_entries
) r
WHERE account_ref IS NOT NULL AND account_ref NOT IN (SELECT account_id FROM accounts)
GROUP BY column_name, account_ref
