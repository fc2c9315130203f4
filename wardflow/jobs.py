"""Registry of the jobs available from the command line."""

from wardflow.plans.acquire import coverage, download, file_checks, links, reachability
from wardflow.plans.analysis import (
    breakdowns,
    rankings,
    reporting_history,
    sketches,
    trends,
)
from wardflow.plans.dashboard import (
    charts,
    datasets,
    filters,
    saved_states,
    serving,
    tested,
)
from wardflow.plans.ingest import domains, drift, inference, load
from wardflow.plans.learning import (
    breach_model,
    forecast,
    long_wait_risk,
    mergers,
    missing_months,
    peer_groups,
    restatement,
)
from wardflow.plans.model import (
    feed_marts,
    incremental,
    maintenance,
    marts,
    monthly,
    refresh,
    revisions,
    staging,
    targets,
)
from wardflow.plans.quality import (
    data_tests,
    freshness,
    measure_checks,
    reconciliation,
    series_checks,
)
from wardflow.streaming import live_marts, loading, monitoring, totals

_JOBS = (
    download.download_new_files,
    download.download_from_sites,
    coverage.audit_month_coverage,
    links.find_year_pages,
    links.select_fiscal_years,
    links.find_csv_links,
    coverage.index_file_months,
    reachability.site_link_depth,
    file_checks.find_copied_files,
    file_checks.find_outdated_files,
    load.load_raw_table,
    inference.infer_raw_schema,
    load.report_file_loads,
    drift.detect_header_drift,
    domains.load_domain_tables,
    domains.load_domain,
    staging.stage_returns,
    marts.build_dim_org,
    marts.build_fact_admissions,
    marts.build_fact_attendances,
    feed_marts.build_tested_marts,
    refresh.refresh_warehouse_from_files,
    refresh.update_warehouse_from_sites,
    maintenance.maintain_warehouse,
    monthly.keep_newest_returns,
    monthly.build_provider_months,
    revisions.upsert_landed_files,
    revisions.replace_revised_months,
    incremental.refresh_marts_incrementally,
    targets.compare_dev_prod,
    monthly.build_dim_org_history,
    refresh.build_marts,
    data_tests.run_staging_tests,
    data_tests.find_duplicate_returns,
    reconciliation.trace_raw_rows,
    reconciliation.reconcile_total_rows,
    measure_checks.check_measure_rules,
    reconciliation.check_flow_balance,
    series_checks.find_reporting_gaps,
    measure_checks.profile_raw_measures,
    series_checks.find_attendance_outliers,
    freshness.check_feed_freshness,
    datasets.dataset_admissions,
    datasets.dataset_attendance_flow,
    datasets.dataset_admission_flow,
    datasets.dataset_admission_flow_balanced,
    charts.chart_admissions_over_time,
    charts.chart_wait_percentages,
    charts.chart_attendance_flow,
    charts.chart_admission_flow,
    filters.filter_value_lists,
    filters.filtered_time_charts,
    filters.filtered_flow_charts,
    charts.chart_attendance_pivot,
    charts.chart_region_series,
    saved_states.find_stale_filter_values,
    tested.publish_tested_dashboard,
    serving.query_stored_dashboard,
    reporting_history.admissions_vintages,
    reporting_history.summarize_revisions,
    breakdowns.four_hour_cube,
    breakdowns.admission_conversion_rates,
    breakdowns.admission_flow_history,
    rankings.provider_league_table,
    rankings.top_long_wait_providers,
    trends.rolling_year_totals,
    trends.like_for_like_growth,
    breakdowns.region_restatement,
    reporting_history.provider_churn,
    trends.breach_streaks,
    rankings.performance_percentiles,
    rankings.long_wait_concentration,
    breakdowns.explain_breach_change,
    trends.seasonal_indices,
    trends.booked_uptake_cohorts,
    trends.find_level_shifts,
    sketches.approx_provider_counts,
    sketches.approx_wait_quantiles,
    reporting_history.provider_lineage,
    missing_months.estimate_missing_months,
    forecast.forecast_admissions,
    peer_groups.provider_peer_groups,
    long_wait_risk.predict_long_wait_risk,
    breach_model.fit_breach_model,
    mergers.infer_provider_mergers,
    restatement.restate_merged_history,
    loading.stream_load_files,
    live_marts.stream_fact_admissions,
    totals.stream_revised_totals,
    live_marts.stream_dim_org,
    totals.stream_latest_flow,
    monitoring.stream_arrival_monitor,
    monitoring.stream_duplicate_alerts,
)

JOBS = {job.__name__: job for job in _JOBS}
