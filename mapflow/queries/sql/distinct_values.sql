WITH different AS (
    SELECT DISTINCT column_name, source_value
    FROM stg_transactions
    UNPIVOT (source_value FOR column_name IN (txn_id, identifier, holder, txn_type, units, txn_date, description))
    WHERE source_value <> ''
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY source_value)::INTEGER AS value_no,
       source_value, count(*) OVER (PARTITION BY column_name) > 40 AS is_truncated
FROM different
QUALIFY value_no <= 40
