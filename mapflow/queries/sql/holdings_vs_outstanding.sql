WITH held AS (
    SELECT company_id, count(*) AS holding_rows, sum(units) AS units FROM holdings GROUP BY company_id
)
SELECT company_id, company_name, shares_outstanding, coalesce(holding_rows, 0) AS holding_rows,
       units::DECIMAL(38, 4) AS migrated_units, (units - shares_outstanding)::DECIMAL(38, 4) AS variance,
       CASE WHEN units = shares_outstanding THEN 'PASS' ELSE 'FAIL' END AS status
FROM company_master
LEFT JOIN held USING (company_id)
