SELECT code_id, currency_code, country_code, code_name,
       (SELECT count(*) FROM company_master WHERE currency_id = code_id) AS company_uses,
       (SELECT count(*) FROM shareholder_master WHERE currency_id = code_id)
           + (SELECT count(*) FROM shareholder_master WHERE residency_country_id = code_id) AS shareholder_uses
FROM ref_codes
