"""Registry of jobs by name, listed in pipeline order."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    audits,
    charts,
    cleaning,
    collection,
    comparisons,
    exports,
    flows,
    ingest,
    modelling,
    pages_to_chart,
    revisions,
    sketches,
    time_series,
)
from tillroll.streaming import monitoring, rows, totals

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        collection.extract_form_options,
        collection.discover_locations,
        collection.summarize_location_lists,
        collection.build_request_manifest,
        collection.list_pending_requests,
        collection.load_page_folder,
        ingest.ingest_reports,
        ingest.audit_report_pages,
        ingest.resume_ingest,
        ingest.extract_html_tables,
        ingest.recover_irregular_tables,
        ingest.compile_slice_files,
        ingest.write_bounded_slices,
        ingest.infer_csv_types,
        cleaning.build_sectors,
        cleaning.build_facts,
        cleaning.store_facts,
        cleaning.validate_slice_rows,
        cleaning.assign_counties,
        cleaning.fill_counties_across_files,
        exports.publish_totals,
        exports.publish_current_totals,
        exports.export_county_sector_quarterly,
        exports.export_county_sector_annual,
        exports.export_county_quarterly,
        exports.export_county_annual,
        exports.export_state_quarterly,
        exports.export_state_annual,
        exports.export_state_sector_annual,
        exports.label_totals_with_statewide,
        exports.export_wide_table,
        exports.pivot_mean_sales,
        exports.export_sorted_facts,
        pages_to_chart.run_pages_to_chart,
        flows.run_slices_to_exports,
        flows.run_saved_pages_to_store,
        flows.run_wide_files_to_charts,
        charts.stack_chart_files,
        charts.stacked_series,
        charts.geography_chart,
        charts.nest_series,
        charts.list_geographies,
        charts.chart_axes,
        charts.label_segments,
        charts.reconcile_sheet_totals,
        revisions.upsert_facts,
        revisions.export_current_figures,
        revisions.refresh_annual_totals,
        revisions.figure_history,
        revisions.state_totals_as_of,
        revisions.audit_repeated_facts,
        revisions.compare_refetched_reports,
        audits.reconcile_statewide_reports,
        audits.allocate_withheld_sales,
        audits.reconcile_quarters_with_years,
        audits.reconcile_export_totals,
        audits.suppression_rates,
        audits.find_missing_periods,
        audits.find_county_name_variants,
        audits.find_misassigned_locations,
        comparisons.sales_cube,
        comparisons.sector_shares,
        comparisons.shift_share,
        comparisons.unincorporated_share,
        comparisons.top_locations_by_sector,
        comparisons.rank_counties,
        comparisons.sector_concentration,
        comparisons.sales_per_unit_quartiles,
        time_series.year_over_year_growth,
        time_series.trailing_year_sales,
        time_series.seasonal_factors,
        time_series.fill_quarter_gaps,
        time_series.smooth_quarterly_sales,
        time_series.flag_unusual_quarters,
        time_series.decline_streaks,
        time_series.fit_sales_trends,
        sketches.approx_sales_quantiles,
        sketches.approx_active_locations,
        sketches.approx_leading_locations,
        modelling.detect_level_shifts,
        modelling.balance_quarters_to_years,
        modelling.expected_location_sales,
        modelling.forecast_county_sales,
        modelling.impute_suppressed_sales,
        modelling.similar_counties,
        modelling.cluster_counties,
        modelling.sector_mix_components,
        rows.stream_current_reports,
        rows.stream_distinct_slice_rows,
        totals.stream_county_totals,
        monitoring.stream_collection_health,
        monitoring.stream_collection_sessions,
        monitoring.stream_retry_outcomes,
    )
}
