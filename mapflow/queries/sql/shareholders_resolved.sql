SELECT shareholder_id, shareholder_name, shareholder_type,
       (SELECT country_code FROM ref_codes WHERE code_id = residency_country_id) AS residency,
       (SELECT currency_code FROM ref_codes WHERE code_id = currency_id) AS currency_code,
       shareholder_status, holder_reference_type, communication_preference, holder_category
FROM shareholder_master
