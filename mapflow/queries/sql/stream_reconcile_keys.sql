WITH sides (txn_key, is_staged) AS (
    SELECT trimmed(txn_id), true
    FROM stg_transactions
    UNION ALL
    SELECT source_transaction_id, false FROM share_registry_transactions
)
SELECT txn_key, count(*) FILTER (is_staged) AS staged_rows, count(*) FILTER (NOT is_staged) AS ledger_rows,
       CASE WHEN ledger_rows < staged_rows THEN 'missing' WHEN staged_rows = 0 THEN 'orphan' ELSE 'duplicate' END AS state
FROM sides
GROUP BY txn_key
HAVING staged_rows <> ledger_rows
