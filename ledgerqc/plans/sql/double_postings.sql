WITH numbered AS (
  SELECT *, row_number() OVER () AS pos, TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS d
  FROM ledger_entries
), latest AS (
  SELECT * FROM numbered WHERE entry_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY d DESC NULLS LAST, file_path DESC, pos DESC) = 1
), folded AS (
  SELECT entry_id, account_id, direction, amount, upper(trim(currency, E' \t\r\n')) AS currency, posted_at FROM latest
  WHERE direction IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND posted_at IS NOT NULL
), steps AS (
  SELECT *, coalesce(posted_at - lag(posted_at) OVER w > INTERVAL 24 HOUR, TRUE) AS begins FROM folded
  WINDOW w AS (PARTITION BY account_id, direction, amount, currency ORDER BY posted_at, entry_id)
), numbered_groups AS (
  SELECT *, count(*) FILTER (begins) OVER (
    PARTITION BY account_id, direction, amount, currency ORDER BY posted_at, entry_id ROWS UNBOUNDED PRECEDING
  ) AS g FROM steps
)
SELECT account_id, direction, amount, currency, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       list(entry_id ORDER BY entry_id) AS entry_ids
FROM numbered_groups GROUP BY account_id, direction, amount, currency, g HAVING count(*) > 1
