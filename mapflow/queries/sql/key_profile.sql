WITH cells AS (
    SELECT 'company_master' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (company_id))::VARCHAR FROM company_master)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shareholder_master' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (shareholder_id))::VARCHAR FROM shareholder_master)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'share_registry_transactions' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (transaction_id))::VARCHAR FROM share_registry_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'holdings' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (holding_id))::VARCHAR FROM holdings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL
    -- The columns of an empty table are profiled too.
    SELECT table_name, column_name, NULL, 0
    FROM information_schema.columns
    WHERE table_name IN ('company_master', 'shareholder_master', 'share_registry_transactions', 'holdings')
      AND ordinal_position > 1
),
profile AS (
    SELECT table_name, column_name, coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
           count(*) FILTER (n > 0) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys, max(n) AS largest_group,
           column_name IN ('units', 'shares_outstanding') AS is_measure
    FROM counted
    GROUP BY table_name, column_name
)
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY is_measure, distinct_keys DESC, column_name)::INTEGER AS key_rank
FROM profile
