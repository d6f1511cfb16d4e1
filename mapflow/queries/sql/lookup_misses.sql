WITH cells (table_name, column_name, row_no, cell) AS (
    SELECT 'stg_transactions', 'holder', row_no, holder FROM stg_transactions
    UNION ALL SELECT 'stg_transactions', 'identifier', row_no, identifier FROM stg_transactions
    UNION ALL SELECT 'stg_holdings', 'holder', row_no, holder FROM stg_holdings
    UNION ALL SELECT 'stg_holdings', 'identifier', row_no, identifier FROM stg_holdings
    UNION ALL SELECT 'master', 'holder', NULL, shareholder_name FROM shareholder_master
    UNION ALL SELECT 'master', 'identifier', NULL, isin FROM company_master
    UNION ALL SELECT 'parent', 'holder', NULL, holder_name FROM stg_shareholders
    UNION ALL SELECT 'parent', 'identifier', NULL, isin FROM stg_companies
),
keys AS (
    SELECT table_name, column_name, folded(cell) AS lookup_key,
           count(*) AS row_count, min(row_no) AS first_row_no
    FROM cells
    GROUP BY ALL
)
SELECT *, bool_or(table_name = 'parent') OVER same_key AS in_parent_extract
FROM keys
WHERE lookup_key IS NOT NULL
WINDOW same_key AS (PARTITION BY column_name, lookup_key)
QUALIFY table_name <> 'parent' AND NOT bool_or(table_name = 'master') OVER same_key
