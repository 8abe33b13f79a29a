"""Every job of the library by query name, for tests that run them all."""

from cohortlens.plans import (
    cohort_jobs,
    fact_jobs,
    figure_jobs,
    geo_jobs,
    identity_jobs,
    learn_jobs,
    maintenance_jobs,
    reports,
    search_jobs,
    stream_jobs,
    submission_jobs,
    workbook_jobs,
)

ALL_JOBS = {
    "cohort_counts": cohort_jobs.cohort_counts,
    "kpi_summary": cohort_jobs.kpi_summary,
    "category_counts": cohort_jobs.category_counts,
    "weighted_rollup": cohort_jobs.region_rollup,
    "region_year_rollup": cohort_jobs.region_year_rollup,
    "grouped_measures": fact_jobs.grouped_measures_job,
    "grouped_row_count": fact_jobs.grouped_row_count_job,
    "series_aggregate": fact_jobs.series_aggregate_job,
    "histogram": cohort_jobs.histogram,
    "median": cohort_jobs.median,
    "approx_median_per_capita": cohort_jobs.approx_median_per_capita,
    "approx_region_quantiles": cohort_jobs.approx_region_quantiles,
    "approx_distinct_municipalities": cohort_jobs.approx_distinct_municipalities,
    "learn_us_tier_thresholds": learn_jobs.learn_us_tier_thresholds,
    "impute_missing_tier": learn_jobs.impute_missing_tier,
    "distribution": cohort_jobs.distribution,
    "score_scatter": cohort_jobs.score_scatter,
    "canada_region_leaderboard": cohort_jobs.canada_region_leaderboard,
    "region_tier_mix": cohort_jobs.region_tier_mix,
    "duplicate_submissions": maintenance_jobs.duplicate_submissions,
    "rejected_cells": maintenance_jobs.rejected_cells_job,
    "stream_ingest_workbooks": stream_jobs.stream_ingest_workbooks,
    "stream_region_rollup": stream_jobs.stream_region_rollup,
    "stream_gazetteer_refresh": stream_jobs.stream_gazetteer_refresh,
    "stream_reporting_progress": stream_jobs.stream_reporting_progress,
    "build_labels": fact_jobs.build_labels,
    "abbreviate_region": fact_jobs.abbreviate_region,
    "format_numbers": fact_jobs.format_numbers,
    "format_text": fact_jobs.format_text,
    "jitter": cohort_jobs.jitter_positions,
    "score_quadrant": cohort_jobs.score_quadrants,
    "category_encode": cohort_jobs.tier_colors,
    "compare_entities": cohort_jobs.compare_entities,
    "map_points": geo_jobs.map_points,
    "filter_in": fact_jobs.filter_in_job,
    "filter_range": fact_jobs.filter_range_job,
    "drop_incomplete": fact_jobs.drop_incomplete_job,
    "select_columns": fact_jobs.select_columns_job,
    "hide_columns": fact_jobs.hide_columns_job,
    "select_entities": cohort_jobs.select_entities_job,
    "valid_selection": cohort_jobs.valid_selection,
    "entity_labels": cohort_jobs.entity_labels,
    "ingest_workbooks": maintenance_jobs.ingest_workbooks,
    "refresh_gazetteer": geo_jobs.refresh_gazetteer,
    "us_region_leaderboard": cohort_jobs.us_region_leaderboard,
    "export_cohort_csv": maintenance_jobs.export_cohort_csv,
    "latest_submissions": maintenance_jobs.latest_submissions,
    "missing_keys": geo_jobs.missing_keys_job,
    "cohort_report_us": reports.cohort_report_us,
    "cohort_report_canada": reports.cohort_report_canada,
    "facet_options": fact_jobs.facet_options,
    "range_bounds": fact_jobs.range_bounds,
    "infer_column_kinds": fact_jobs.infer_column_kinds,
    "mixed_period_check": cohort_jobs.mixed_period_check,
    "coverage_counts": geo_jobs.coverage_counts,
    "attach_coords": geo_jobs.attach_coords_job,
    "apply_overrides": geo_jobs.apply_overrides_job,
    "scale_to_max": geo_jobs.scale_to_max,
    "sort_nulls_last": fact_jobs.sort_nulls_last_job,
    "top_bottom": cohort_jobs.top_bottom_ranking,
    "usd_region_rollup": cohort_jobs.usd_region_rollup,
    "year_over_year_change": cohort_jobs.year_over_year_change,
    "read_workbooks": workbook_jobs.read_workbook_files,
    "workbook_ingest_report": workbook_jobs.workbook_ingest_report,
    "refresh_dashboard_data": workbook_jobs.refresh_dashboard_data,
    "standardise_submissions": submission_jobs.standardise_submissions,
    "submission_revisions": submission_jobs.submission_revisions,
    "suggest_coordinates": geo_jobs.suggest_coordinates,
    "complete_figures": figure_jobs.complete_figures,
    "audit_figures": figure_jobs.audit_figures,
    "municipality_identity": identity_jobs.municipality_identity,
    "notes_search": search_jobs.notes_search,
    "facts_as_of": figure_jobs.facts_as_of,
    "population_peers": figure_jobs.population_peers,
    "nearby_municipalities": figure_jobs.nearby_municipalities,
    "capex_cube": figure_jobs.capex_cube,
    "municipality_scorecards": figure_jobs.municipality_scorecards,
    "missing_submissions": figure_jobs.missing_submissions,
}
