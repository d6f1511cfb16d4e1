SELECT row_no, row_number() OVER (ORDER BY row_no) AS scan_position, txn_id, units
FROM stg_transactions
WHERE txn_type IN ('SELL', 'XFER_OUT') AND description <> ''
