WITH RECURSIVE
rules AS (SELECT mapping_name, unnest(column_rules, max_depth := 2) FROM mapping_registry),
needs AS (
    SELECT DISTINCT rules.mapping_name, filler.mapping_name AS needed
    FROM rules
    JOIN mapping_registry AS filler ON filler.target_table = lookup_table AND filler.mapping_name <> rules.mapping_name
    WHERE rule_type = 'LOOKUP'
),
walks AS (
    SELECT mapping_name, mapping_name AS reached, 0 AS steps FROM mapping_registry
    UNION
    SELECT walks.mapping_name, needed, steps + 1
    FROM walks
    JOIN needs ON needs.mapping_name = reached
    WHERE steps < (SELECT count(*) FROM mapping_registry)
)
SELECT mapping_name,
       coalesce(list(reached ORDER BY reached) FILTER (steps = 1), []) AS depends_on,
       count(DISTINCT reached)::INTEGER - 1 AS upstream_count,
       CASE WHEN max(steps) < (SELECT count(*) FROM mapping_registry) THEN max(steps) + 1 END AS load_wave,
       bool_or(steps > 0 AND reached = mapping_name) AS on_cycle
FROM walks
GROUP BY mapping_name
