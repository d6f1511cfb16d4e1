SELECT company_id, shareholder_id, holding_id, identifier, units, as_of_date,
       count(*) OVER (PARTITION BY company_id, shareholder_id) - 1 AS superseded_rows
FROM holdings
QUALIFY row_number() OVER (
    PARTITION BY company_id, shareholder_id ORDER BY as_of_date DESC NULLS LAST, holding_id DESC
) = 1
