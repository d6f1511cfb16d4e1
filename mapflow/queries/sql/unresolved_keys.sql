WITH keys (table_name, column_name, id, parent) AS (
    SELECT 'company_master', 'currency_id', currency_id, 'code' FROM company_master
    UNION ALL SELECT 'shareholder_master', 'company_id', company_id, 'company' FROM shareholder_master
    UNION ALL SELECT 'shareholder_master', 'residency_country_id', residency_country_id, 'code' FROM shareholder_master
    UNION ALL SELECT 'shareholder_master', 'currency_id', currency_id, 'code' FROM shareholder_master
    UNION ALL SELECT 'share_registry_transactions', 'company_id', company_id, 'company' FROM share_registry_transactions
    UNION ALL SELECT 'share_registry_transactions', 'shareholder_id', shareholder_id, 'holder' FROM share_registry_transactions
    UNION ALL SELECT 'holdings', 'company_id', company_id, 'company' FROM holdings
    UNION ALL SELECT 'holdings', 'shareholder_id', shareholder_id, 'holder' FROM holdings
),
known (known_parent, known_id) AS (
    SELECT 'code', code_id FROM ref_codes
    UNION ALL SELECT 'company', company_id FROM company_master
    UNION ALL SELECT 'holder', shareholder_id FROM shareholder_master
),
listed (table_name, column_name) AS (
    SELECT 'company_master', 'currency_id'
    UNION ALL SELECT 'shareholder_master', unnest(['company_id', 'residency_country_id', 'currency_id'])
    UNION ALL SELECT 'share_registry_transactions', unnest(['company_id', 'shareholder_id'])
    UNION ALL SELECT 'holdings', unnest(['company_id', 'shareholder_id'])
)
SELECT table_name, column_name, count(parent) AS total_rows, count(parent) - count(id) AS null_rows,
       count(id) FILTER (known_id IS NULL) AS dangling_rows,
       count(DISTINCT id) FILTER (known_id IS NULL) AS dangling_ids
FROM listed
LEFT JOIN keys USING (table_name, column_name)
LEFT JOIN known ON known_parent = parent AND known_id = id
GROUP BY table_name, column_name
