WITH coded AS (
    SELECT row_no, communication_preference AS raw, upper(trimmed(raw)) AS code
    FROM stg_shareholders
)
SELECT row_no,
       CASE WHEN code IS NULL THEN 'blank' WHEN code IN ('EMAIL', 'POST', 'NONE') THEN 'mapped' ELSE 'unmapped' END AS outcome,
       CASE code WHEN 'EMAIL' THEN 'E' WHEN 'POST' THEN 'P' END AS strict_value,
       CASE outcome WHEN 'unmapped' THEN 'P' ELSE strict_value END AS fallback_value,
       CASE outcome WHEN 'unmapped' THEN raw END AS rejected_value
FROM coded
