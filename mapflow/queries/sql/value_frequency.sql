SELECT column_name, source_value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, source_value NULLS LAST) AS value_rank
FROM stg_shareholders UNPIVOT INCLUDE NULLS (
    source_value FOR column_name IN (
        holder_type, residency_country, currency, holder_status, drp_flag, communication_preference, holder_category
    )
)
GROUP BY column_name, source_value
