SELECT h.holding_id, c.company_name, c.ticker, r.currency_code, s.shareholder_name,
       h.identifier, h.units, h.as_of_date
FROM holdings AS h
LEFT JOIN company_master AS c ON c.company_id = h.company_id
LEFT JOIN ref_codes AS r ON r.code_id = c.currency_id
LEFT JOIN shareholder_master AS s ON s.shareholder_id = h.shareholder_id
