WITH e AS (
  SELECT entry_id AS k, file_path, account_id, posted_at FROM ledger_entries
  UNION ALL SELECT transaction_id, file_path, acct_no, booking_ts FROM legacy_entries
), found AS (
  SELECT account_id, posted_at, count(DISTINCT k) AS candidates, min(k) AS k, count(*) FILTER (k IS NULL) AS keyless
  FROM e WHERE posted_at IS NOT NULL AND account_id IS NOT NULL GROUP BY account_id, posted_at
)
SELECT file_path AS filename, e.account_id, e.posted_at, coalesce(candidates, 0) AS candidate_keys,
       CASE WHEN candidates = 1 THEN f.k END AS repaired_key, coalesce(keyless, 1) AS keyless_rows
FROM e LEFT JOIN found f ON e.account_id = f.account_id AND e.posted_at = f.posted_at WHERE e.k IS NULL
