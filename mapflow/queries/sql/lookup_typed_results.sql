WITH issuers AS (
    SELECT listing_date, shares_outstanding, folded(isin) AS security
    FROM company_master
    QUALIFY company_id = max(company_id) OVER (PARTITION BY security)
),
deliveries AS (
    SELECT landed_at, folded(holder) AS name
    FROM stg_transactions
    QUALIFY row_no = max(row_no) OVER (PARTITION BY name)
),
staged AS (
    SELECT row_no, folded(identifier) AS security, folded(holder) AS name
    FROM stg_holdings
)
SELECT row_no, listing_date::VARCHAR AS listed_text, listing_date::TIMESTAMP AS listed_at,
       shares_outstanding::VARCHAR AS outstanding_text, TRY_CAST(shares_outstanding AS BIGINT) AS outstanding_count,
       landed_at::DATE AS last_delivery
FROM staged
LEFT JOIN issuers USING (security)
LEFT JOIN deliveries USING (name)
