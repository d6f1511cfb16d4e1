WITH master AS (
    SELECT shareholder_id, folded(shareholder_name) AS name, trimmed(communication_preference) AS preference
    FROM shareholder_master
    QUALIFY shareholder_id = max(shareholder_id) OVER (PARTITION BY name)
),
staged AS (
    SELECT row_no, folded(holder) AS name
    FROM stg_transactions
)
SELECT row_no,
       CASE WHEN staged.name IS NULL THEN 'blank' WHEN master.name IS NULL THEN 'fallback' ELSE 'hit' END AS outcome,
       CASE outcome WHEN 'fallback' THEN -1 ELSE master.shareholder_id END AS shareholder_id,
       CASE outcome WHEN 'fallback' THEN 'P' ELSE preference END AS communication_preference
FROM staged
LEFT JOIN master ON master.name = staged.name
