WITH flags AS (
    SELECT row_no, column_name, folded(cell) AS word,
           CASE WHEN word IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN word IN ('false', 'f', 'no', 'n', '0') THEN false
           END AS flag
    FROM stg_shareholders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (drp_flag, initial_allocation_flag))
)
SELECT row_no, column_name, flag,
       CASE WHEN word IS NULL THEN 'blank' WHEN flag IS NULL THEN 'invalid' ELSE 'ok' END AS outcome
FROM flags
