WITH marked AS (
    SELECT *, transaction_id > min(transaction_id) OVER (PARTITION BY source_transaction_id) AS is_surplus
    FROM share_registry_transactions
)
SELECT source_transaction_id, count(*) AS row_count,
       count(DISTINCT (company_id, shareholder_id, transaction_type, units, transaction_date, transaction_description)) AS versions,
       CASE versions WHEN 1 THEN 'double_load' ELSE 'conflict' END AS cause,
       min(transaction_id) AS first_id, max(transaction_id) AS last_id,
       coalesce(sum(units) FILTER (is_surplus), 0) AS surplus_units
FROM marked
GROUP BY source_transaction_id
HAVING count(*) > 1
