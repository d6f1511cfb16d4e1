WITH units AS (
    SELECT company_id, shareholder_id, units AS traded FROM share_registry_transactions
    UNION ALL BY NAME
    SELECT company_id, shareholder_id, units AS held FROM holdings
),
totals AS (
    SELECT CASE grouping(company_id, shareholder_id) WHEN 0 THEN 'position' WHEN 1 THEN 'company' ELSE 'total' END AS grain,
           company_id, shareholder_id,
           coalesce(sum(traded), 0) AS transaction_units, coalesce(sum(held), 0) AS holdings_units
    FROM units
    GROUP BY ROLLUP (company_id, shareholder_id)
)
SELECT *, transaction_units - holdings_units AS variance,
       CASE WHEN transaction_units = holdings_units THEN 'PASS' ELSE 'FAIL' END AS status
FROM totals
