WITH counted (table_name, row_count) AS (
    SELECT 'stg_companies', count(*) FROM stg_companies
    UNION ALL SELECT 'stg_shareholders', count(*) FROM stg_shareholders
    UNION ALL SELECT 'stg_corporate_actions', count(*) FROM stg_corporate_actions
    UNION ALL SELECT 'stg_transactions', count(*) FROM stg_transactions
    UNION ALL SELECT 'stg_holdings', count(*) FROM stg_holdings
    UNION ALL SELECT 'company_master', count(*) FROM company_master
    UNION ALL SELECT 'shareholder_master', count(*) FROM shareholder_master
    UNION ALL SELECT 'share_registry_transactions', count(*) FROM share_registry_transactions
    UNION ALL SELECT 'holdings', count(*) FROM holdings
    UNION ALL SELECT 'ref_codes', count(*) FROM ref_codes
)
SELECT table_name, row_count,
       list(
           column_name || ' ' ||
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
           ORDER BY ordinal_position
       ) AS column_types
FROM counted
JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count
