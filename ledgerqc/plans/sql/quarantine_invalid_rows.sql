WITH judged AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN entry_id IS NULL THEN 'key_present' END,
      CASE WHEN amount <= 0 THEN 'amount_positive' END,
      CASE WHEN currency IS NOT NULL AND NOT EXISTS (FROM accounts a WHERE a.currency = l.currency) THEN 'currency_known' END,
      CASE WHEN branch_code IS NOT NULL AND NOT EXISTS (FROM branches b WHERE b.branch_code = l.branch_code) THEN 'branch_known' END,
      CASE WHEN EXISTS (FROM accounts a WHERE a.account_id = l.account_id AND a.closed_on < CAST(l.posted_at AS DATE))
        THEN 'account_open' END,
      CASE WHEN reversal_of IS NOT NULL AND NOT EXISTS (FROM ledger_entries r WHERE r.entry_id = l.reversal_of)
        THEN 'reversal_known' END
    ], lambda name: name IS NOT NULL)) AS failed_rules
  FROM ledger_entries l
)
SELECT * FROM judged WHERE len(failed_rules) > 0
