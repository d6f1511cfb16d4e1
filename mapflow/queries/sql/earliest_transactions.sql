WITH ranked AS (
    SELECT row_number() OVER (ORDER BY transaction_date NULLS LAST, transaction_id)::INTEGER AS line_no, *
    FROM share_registry_transactions
)
SELECT line_no, transaction_id, source_transaction_id, shareholder_name, transaction_type, units,
       transaction_date, transaction_description
FROM ranked
LEFT JOIN shareholder_master USING (shareholder_id)
WHERE line_no <= 20
