WITH G AS (SELECT transaction_id FROM legacy_entries)
SELECT 'transaction_id' AS key_column,
       CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS unique_ids,
       CAST(COUNT(*) - COUNT(DISTINCT transaction_id) AS BIGINT) AS duplicate_rows,
       CASE WHEN COUNT(*) = 0 THEN 0.0
            ELSE CAST(COUNT(*) - COUNT(DISTINCT transaction_id) AS DOUBLE) * 100.0 / CAST(COUNT(*) AS DOUBLE) END AS duplicate_rate_pct,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT transaction_id FROM G WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2)) AS duplicated_keys
FROM G
