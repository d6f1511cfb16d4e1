SELECT transaction_type, count(*) AS txn_count, sum(units)::DECIMAL(38, 4) AS total_units
FROM share_registry_transactions
GROUP BY transaction_type
