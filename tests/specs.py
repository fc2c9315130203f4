"""Map each job with an exact result to the SQL spec that defines its expected output."""

SPECS = {
    "download_new_files": "download_outcomes",
    "audit_month_coverage": "month_coverage",
    "find_year_pages": "year_pages",
    "select_fiscal_years": "selected_years",
    "find_csv_links": "csv_links",
    "index_file_months": "file_months",
    "site_link_depth": "page_depths",
    "find_copied_files": "copied_files",
    "find_outdated_files": "outdated_files",
    "load_raw_table": "accepted_records",
    "infer_raw_schema": "inferred_columns",
    "report_file_loads": "file_load_counts",
    "detect_header_drift": "header_changes",
    "stage_returns": "staged_returns",
    "build_dim_org": "provider_dimension",
    "build_fact_admissions": "admissions_fact",
    "build_fact_attendances": "attendances_fact",
    "build_tested_marts": "feed_build_summary",
    "refresh_warehouse_from_files": "warehouse_control_totals",
    "keep_newest_returns": "unique_returns",
    "build_provider_months": "provider_months",
    "upsert_landed_files": "merged_returns",
    "replace_revised_months": "winning_releases",
    "refresh_marts_incrementally": "increment_changes",
    "compare_dev_prod": "dimension_changes",
    "build_dim_org_history": "provider_history",
    "build_marts": "mart_control_totals",
    "run_staging_tests": "staging_test_results",
    "find_duplicate_returns": "duplicate_returns",
    "trace_raw_rows": "raw_row_fates",
    "reconcile_total_rows": "total_row_differences",
    "check_measure_rules": "broken_rules",
    "check_flow_balance": "flow_imbalances",
    "find_reporting_gaps": "reporting_gaps",
    "profile_raw_measures": "measure_profile",
    "find_attendance_outliers": "attendance_outliers",
    "check_feed_freshness": "feed_freshness",
    "dataset_admissions": "labelled_admissions",
    "dataset_attendance_flow": "attendance_flow_edges",
    "dataset_admission_flow": "published_flow_edges",
    "dataset_admission_flow_balanced": "balanced_flow_edges",
    "chart_admissions_over_time": "monthly_admissions",
    "chart_wait_percentages": "monthly_wait_percentages",
    "chart_attendance_flow": "attendance_flow_totals",
    "chart_admission_flow": "admission_flow_totals",
    "filter_value_lists": "filter_choices",
    "filtered_time_charts": "time_charts_per_state",
    "filtered_flow_charts": "flow_charts_per_state",
    "chart_attendance_pivot": "attendance_pivot",
    "chart_region_series": "region_series",
    "find_stale_filter_values": "stale_filter_values",
    "admissions_vintages": "admission_vintages",
    "summarize_revisions": "revision_sizes",
    "four_hour_cube": "performance_cube",
    "admission_conversion_rates": "conversion_rates",
    "admission_flow_history": "flow_history",
    "provider_league_table": "league_table",
    "top_long_wait_providers": "top_long_waits",
    "rolling_year_totals": "rolling_totals",
    "like_for_like_growth": "like_for_like",
    "region_restatement": "restated_regions",
    "provider_churn": "monthly_churn",
    "breach_streaks": "streaks_in_breach",
    "performance_percentiles": "performance_bands",
    "long_wait_concentration": "wait_concentration",
    "explain_breach_change": "breach_change",
    "seasonal_indices": "seasonality",
    "booked_uptake_cohorts": "booking_cohorts",
    "find_level_shifts": "level_shifts",
    "provider_lineage": "code_lineages",
    "stream_load_files": "staged_file_summary",
    "stream_fact_admissions": "released_admissions",
    "stream_revised_totals": "regional_totals",
    "stream_dim_org": "dimension_with_last_period",
    "stream_latest_flow": "regional_latest_flow",
    "stream_arrival_monitor": "weekly_arrivals",
    "stream_duplicate_alerts": "repeated_returns",
}
