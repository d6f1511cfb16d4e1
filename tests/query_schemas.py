"""Expected output schema (column names, order and types) of each built-in query."""

SCHEMAS = {
    "approx_column_profile": "table_name string, column_name string, filled_rows bigint, approx_distinct bigint",
    "approx_hot_lookup_keys": "column_name string, lookup_key string, approx_rows bigint, filled_rows bigint",
    "approx_units_quantiles": "table_name string, pct int, value_count bigint, approx_units double",
    "cast_booleans": "row_no bigint, column_name string, flag boolean, outcome string",
    "cast_dates": "row_no bigint, outcome string, parsed_date date, format_no int, is_ambiguous boolean",
    "cast_numbers": "row_no bigint, outcome string, as_integer int, as_numeric decimal(20,4), as_double double",
    "cast_text": "row_no bigint, outcome string, as_text string, trimmed_chars int",
    "cast_timestamps": "row_no bigint, outcome string, parsed_at timestamp_ntz",
    "chain_load": """step_no int, mapping_name string, status string, source_rows bigint, inserted_rows bigint,
        failed_rows bigint, lookup_failures bigint""",
    "code_usage": """code_id bigint, currency_code string, country_code string, code_name string, company_uses bigint,
        shareholder_uses bigint""",
    "column_coverage": """mapping_name string, column_no int, column_name string, sql_type string, rule_type string,
        coverage string""",
    "column_profile": """table_name string, column_name string, row_count bigint, blank_rows bigint,
        distinct_values bigint, min_value string, max_value string, max_length int, number_rows bigint,
        whole_rows bigint, boolean_rows bigint, date_rows bigint, timestamp_rows bigint""",
    "companies_resolved": """company_id bigint, company_name string, ticker string, exchange_code string, isin string,
        sedol string, currency_id bigint, shares_outstanding decimal(20,0), company_status string, listing_date date,
        currency_code string""",
    "constraint_violations": "row_no bigint, column_name string, violation string",
    "corporate_actions_resolved": """corporate_action_id bigint, company_id bigint, action_code string,
        action_type string, ex_date date, record_date date, payment_date date, effective_date date,
        drp_price decimal(18,4), amount_per_unit decimal(18,4), split_ratio decimal(18,4), company_name string""",
    "discarded_column_audit": """mapping_name string, source_column string, source_rows bigint, filled_rows bigint,
        distinct_values bigint""",
    "distinct_values": "column_name string, value_no int, source_value string, is_truncated boolean",
    "duplicate_keys": """source_transaction_id string, row_count bigint, versions bigint, cause string, first_id bigint,
        last_id bigint, surplus_units decimal(38,4)""",
    "earliest_transactions": """line_no int, transaction_id bigint, source_transaction_id string,
        shareholder_name string, transaction_type string, units decimal(20,4), transaction_date date,
        transaction_description string""",
    "expression_template": """row_no bigint, trade_ref string, memo string, unit_cents decimal(20,4),
        cents_failed boolean""",
    "extract_control_totals": """security_key string, outstanding decimal(38,8), ledger_units decimal(38,8),
        snapshot_units decimal(38,8), invalid_cells bigint, status string""",
    "failure_profile": """mapping_name string, error_column string, error_kind string, failed_rows bigint,
        first_row_no bigint, last_row_no bigint, share_of_source double""",
    "failure_report": """row_no bigint, scan_position bigint, error_column string, error_kind string, raw_value string,
        failed_rows bigint, would_insert bigint, more_rows bigint""",
    "fanout_actions": """mapping_name string, row_no bigint, company_id bigint, action_code string, ex_date date,
        payment_date date, amount_per_unit decimal(18,4), effective_date date, split_ratio decimal(18,4),
        error_column string, status string""",
    "files_to_production": """file_path string, outcome string, source_rows bigint, failed_rows bigint,
        inserted_rows bigint, inserted_units decimal(38,4), first_transaction_id bigint""",
    "filtered_row_positions": "row_no bigint, scan_position bigint, txn_id string, units string",
    "header_normalization": """file_path string, column_no int, raw_header string, column_name string,
        change_note string""",
    "holder_identity_clusters": "row_no bigint, cluster_id bigint, cluster_rows bigint, cluster_names bigint",
    "holdings_resolved": """holding_id bigint, company_name string, ticker string, currency_code string,
        shareholder_name string, identifier string, units decimal(20,4), as_of_date date""",
    "holdings_vs_outstanding": """company_id bigint, company_name string, shares_outstanding decimal(20,0),
        holding_rows bigint, migrated_units decimal(38,4), variance decimal(38,4), status string""",
    "ingest_csv_rows": "file_path string, record_no bigint, column_names array<string>, cells array<string>",
    "ingest_landing_folder": """file_path string, stage_name string, status string, reason string, column_count int,
        expected_rows bigint, loaded_rows bigint""",
    "ingest_workbook_rows": "file_path string, sheet_row bigint, cells array<string>",
    "ingestion_history": """source_file string, stage_name string, was_converted boolean, column_count int,
        loaded_rows bigint""",
    "insert_new_transactions": """transaction_id bigint, row_no bigint, company_id bigint, shareholder_id bigint,
        source_transaction_id string, transaction_type string, units decimal(20,4), transaction_date date,
        transaction_description string""",
    "key_profile": """table_name string, column_name string, null_rows bigint, distinct_keys bigint,
        repeated_keys bigint, largest_group bigint, is_measure boolean, key_rank int""",
    "landing_schema_drift": """file_path string, stage_table string, missing_columns array<string>,
        extra_columns array<string>, is_reordered boolean, broken_mappings array<string>""",
    "latest_holdings": """company_id bigint, shareholder_id bigint, holding_id bigint, identifier string,
        units decimal(20,4), as_of_date date, superseded_rows bigint""",
    "ledger_vs_snapshot": """grain string, company_id bigint, shareholder_id bigint, transaction_units decimal(38,4),
        holdings_units decimal(38,4), variance decimal(38,4), status string""",
    "load_companies": """row_no bigint, company_id bigint, company_name string, ticker string, exchange_code string,
        isin string, sedol string, currency_id bigint, shares_outstanding decimal(20,0), company_status string,
        listing_date date, error_column string, error_kind string, status string""",
    "load_corporate_actions": """row_no bigint, corporate_action_id bigint, company_id bigint, action_code string,
        action_type string, ex_date date, record_date date, payment_date date, effective_date date,
        drp_price decimal(18,4), amount_per_unit decimal(18,4), split_ratio decimal(18,4), error_column string,
        error_kind string, status string""",
    "load_filtered_append": """transaction_id bigint, company_id bigint, shareholder_id bigint,
        source_transaction_id string, transaction_type string, units decimal(20,4), transaction_date date,
        transaction_description string, is_new boolean""",
    "load_holdings": """row_no bigint, holding_id bigint, company_id bigint, shareholder_id bigint, identifier string,
        units decimal(20,4), as_of_date date, error_column string, error_kind string, status string""",
    "load_shareholders": """row_no bigint, shareholder_id bigint, company_id bigint, shareholder_name string,
        shareholder_type string, residency_country_id bigint, currency_id bigint, shareholder_status string,
        holder_reference_type string, holder_reference_number string, communication_preference string,
        holder_category string, error_column string, error_kind string, status string""",
    "load_transactions": """row_no bigint, transaction_id bigint, company_id bigint, shareholder_id bigint,
        source_transaction_id string, transaction_type string, units decimal(20,4), transaction_date date,
        transaction_description string, error_column string, error_kind string, status string""",
    "load_with_unique_columns": """row_no bigint, shareholder_name string, holder_reference_number string,
        legacy_code string, error_column string, error_kind string, conflict_column string, conflict_row_no bigint,
        status string""",
    "lookup_ambiguity": """lookup_table string, lookup_key string, candidates bigint, chosen_id bigint,
        lowest_id bigint, affected_rows bigint""",
    "lookup_candidates": """table_name string, column_name string, lookup_table string, match_column string,
        resolved_rows bigint, ambiguous_rows bigint, filled_rows bigint""",
    "lookup_fallback": "row_no bigint, outcome string, shareholder_id bigint, communication_preference string",
    "lookup_miss_suggestions": """lookup_key string, row_count bigint, shareholder_id bigint, suggested_name string,
        edit_distance int""",
    "lookup_misses": """table_name string, column_name string, lookup_key string, row_count bigint, first_row_no bigint,
        in_parent_extract boolean""",
    "lookup_typed_results": """row_no bigint, listed_text string, listed_at timestamp_ntz, outstanding_text string,
        outstanding_count bigint, last_delivery date""",
    "mapping_change_impact": """target_column string, source_value string, result_before string, result_after string,
        row_count bigint, first_row_no bigint""",
    "mapping_load_order": """mapping_name string, depends_on array<string>, upstream_count int, load_wave int,
        on_cycle boolean""",
    "mapping_preflight": "mapping_name string, problem_no int, problem string, target_column string, detail string",
    "mapping_rule_listing": """mapping_name string, rule_no int, target_column string, rule_type string, detail string,
        unmapped_behaviour string, source_value string, target_value string""",
    "minimal_key_discovery": """key_columns string, key_size int, distinct_keys bigint, distinct_rows bigint,
        has_measure boolean""",
    "repair_ledger": """transaction_id bigint, change_kind string, row_no bigint, company_id bigint,
        shareholder_id bigint, source_transaction_id string, transaction_type string, units decimal(20,4),
        transaction_date date, transaction_description string""",
    "replace_holdings_by_company": """holding_id bigint, company_id bigint, shareholder_id bigint, identifier string,
        units decimal(20,4), as_of_date date, is_new boolean""",
    "replay_quarantine": """row_no bigint, outcome string, original_column string, original_kind string,
        transaction_id bigint, company_id bigint, shareholder_id bigint, units decimal(20,4), error_column string,
        error_kind string""",
    "restage_later_batches": """folder string, stage_table string, file_path string, column_names array<string>,
        row_count bigint, files_loaded bigint, files_rejected bigint, rows_ever_loaded bigint""",
    "rule_failure_quarantine": """row_no bigint, target_column string, source_column string, sql_type string,
        error_kind string, raw_value string, is_first boolean, row_errors int""",
    "rule_precheck": """mapping_name string, target_column string, rule_type string, filled_rows bigint,
        null_rows bigint, failed_rows bigint""",
    "run_registered_mappings": """mapping_name string, status string, exit_code int, source_rows bigint,
        inserted_rows bigint, failed_rows bigint, message string""",
    "shareholders_resolved": """shareholder_id bigint, shareholder_name string, shareholder_type string,
        residency string, currency_code string, shareholder_status string, holder_reference_type string,
        communication_preference string, holder_category string""",
    "source_inventory": """file_path string, folder string, file_name string, list_no bigint, size_bytes bigint,
        needs_conversion boolean, default_table string""",
    "split_adjusted_units": "transaction_id bigint, splits_applied int, split_factor double, adjusted_units double",
    "stage_typed_table": "event_id string, ts string, user_id string, event_type string, value string, props string",
    "stage_vs_target_counts": """mapping_name string, source_table string, target_table string, staging_rows bigint,
        filtered_rows bigint, production_rows bigint, variance bigint""",
    "stream_batch_verdicts": """batch_id bigint, landed_at timestamp_ntz, source_rows bigint, failed_rows bigint,
        first_failed_row bigint, releasable_rows bigint, status string""",
    "stream_control_totals": """trade_date date, row_count bigint, total_units decimal(38,4), bad_units bigint,
        late_rows bigint""",
    "stream_drop_resent": """row_no bigint, txn_id string, identifier string, holder string, txn_type string,
        units string, txn_date string, description string""",
    "stream_landing_ingest": """stage_table string, landing_date date, files_loaded bigint, files_rejected bigint,
        files_warned bigint, rows_loaded bigint""",
    "stream_load_transactions": """row_no bigint, destination string, company_id bigint, shareholder_id bigint,
        source_transaction_id string, transaction_type string, units decimal(20,4), transaction_date date,
        transaction_description string, error_column string, error_kind string""",
    "stream_reconcile_keys": "txn_key string, staged_rows bigint, ledger_rows bigint, state string",
    "stream_unmapped_codes": """target_column string, code string, rule_type string, row_count bigint,
        first_row_no bigint, last_row_no bigint""",
    "stream_upsert_holdings": """company_id bigint, shareholder_id bigint, identifier string, units decimal(20,4),
        as_of_date date, row_no bigint, rows_seen bigint""",
    "suggest_holder_type": "row_no bigint, known_type string, suggested_type string, confidence double",
    "suggest_renamed_columns": """file_path string, column_no int, column_name string, known_role string,
        suggested_role string, confidence double""",
    "table_row_counts": "table_name string, row_count bigint, column_types array<string>",
    "totals_by_type": "transaction_type string, txn_count bigint, total_units decimal(38,4)",
    "unresolved_keys": """table_name string, column_name string, total_rows bigint, null_rows bigint,
        dangling_rows bigint, dangling_ids bigint""",
    "upsert_shareholders": """shareholder_id bigint, company_id bigint, shareholder_name string,
        shareholder_type string, residency_country_id bigint, currency_id bigint, shareholder_status string,
        holder_reference_type string, holder_reference_number string, communication_preference string,
        holder_category string, merge_action string""",
    "value_frequency": "column_name string, source_value string, row_count bigint, value_rank bigint",
    "value_map_drift": """mapping_name string, target_column string, code string, state string, target_value string,
        row_count bigint, spellings bigint""",
    "value_map_fallback": """row_no bigint, outcome string, strict_value string, fallback_value string,
        rejected_value string""",
    "workbook_sheets": """file_path string, sheet_no int, sheet_name string, status string, column_names array<string>,
        data_rows bigint""",
}
