WITH cells (lookup_table, id, cell) AS (
    SELECT 'shareholder_master', shareholder_id, shareholder_name FROM shareholder_master
    UNION ALL SELECT 'company_master', company_id, isin FROM company_master
    UNION ALL SELECT 'shareholder_master', NULL, holder FROM stg_transactions
    UNION ALL SELECT 'company_master', NULL, identifier FROM stg_transactions
)
SELECT lookup_table, folded(cell) AS lookup_key,
       count(id) AS candidates, max(id) AS chosen_id, min(id) AS lowest_id, count(*) - count(id) AS affected_rows
FROM cells
GROUP BY lookup_table, lookup_key
HAVING count(id) > 1 AND lookup_key IS NOT NULL
