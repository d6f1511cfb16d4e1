WITH targets AS (
    SELECT mapping_name, validation_key, generate_subscripts(target_columns, 1)::INTEGER AS column_no,
           unnest(target_columns, max_depth := 2)
    FROM mapping_registry
),
rules AS (SELECT mapping_name, unnest(column_rules, max_depth := 2) FROM mapping_registry)
SELECT targets.mapping_name, column_no, column_name, sql_type, rule_type,
       CASE WHEN is_identity THEN 'no validation required'
            WHEN target_column IS NULL THEN 'not validated'
            WHEN list_contains(validation_key, column_name) THEN 'identifying key'
            ELSE 'compared'
       END AS coverage
FROM targets
LEFT JOIN rules ON rules.mapping_name = targets.mapping_name AND target_column = column_name
