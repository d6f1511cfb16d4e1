SELECT *, (SELECT currency_code FROM ref_codes WHERE code_id = currency_id) AS currency_code
FROM company_master
