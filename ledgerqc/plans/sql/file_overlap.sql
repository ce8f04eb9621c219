WITH keys AS (
  SELECT entry_id AS k, file_path FROM ledger_entries WHERE entry_id IS NOT NULL
  UNION SELECT transaction_id, file_path FROM legacy_entries WHERE transaction_id IS NOT NULL
), dated AS (
  SELECT *, coalesce(TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})', 1) AS DATE), DATE '9999-12-31') AS d,
         count(*) OVER (PARTITION BY file_path) AS n FROM keys
)
SELECT a.file_path AS first_file, b.file_path AS second_file, count(*) AS shared_keys, any_value(b.n) AS second_keys,
       count(*) / any_value(b.n) * 100 AS repeated_pct
FROM dated a JOIN dated b ON a.k = b.k AND (a.d < b.d OR (a.d = b.d AND a.file_path < b.file_path))
GROUP BY a.file_path, b.file_path
