WITH rules AS (
    SELECT mapping_name, generate_subscripts(column_rules, 1)::INTEGER AS rule_no, unnest(column_rules, max_depth := 2)
    FROM mapping_registry
),
pairs AS (SELECT *, unnest(CASE WHEN len(value_map) > 0 THEN value_map ELSE [NULL] END) AS pair FROM rules)
SELECT mapping_name, rule_no, target_column, rule_type,
       CASE rule_type
           WHEN 'DIRECT' THEN format('from {}', source_column)
           WHEN 'VALUE_MAP' THEN format('from {} via value map', source_column)
           WHEN 'LOOKUP' THEN
               format('from {} via {}.{} -> {}', source_column, lookup_table, lookup_match_column, lookup_return_column)
           WHEN 'CONSTANT' THEN format('= {}', constant_value)
           WHEN 'EXPRESSION' THEN format('= {}', expression_template)
           WHEN 'NULL' THEN '(deliberately empty)'
       END AS detail,
       if(allow_unmapped, format('fallback: {}', coalesce(unmapped_default, 'NULL')),
          'no fallback (unmapped values fail the row)') AS unmapped_behaviour,
       pair.source_value, pair.target_value
FROM pairs
