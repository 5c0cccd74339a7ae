"""Every ready-to-run job by name, for the command-line runner.

Each job takes a ``SparkSession`` and an export folder and returns its
result as a DataFrame; jobs that own tables have already written them under
the session's shared folder when the DataFrame is returned."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import credit_jobs, credit_reports, diagnostic_reports, experiment_reports
from ledgerlens.plans import reports, root_cause, shop_jobs, stream_reports

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # shop reports
    "top_countries": reports.top_countries_report,
    "monthly_conversion": reports.monthly_conversion_report,
    "monthly_conversion_per_user": reports.monthly_conversion_per_user_report,
    "monthly_conversion_approx": reports.monthly_conversion_approx_report,
    "never_completed_users": reports.never_completed_users_report,
    "cohort_retention": reports.cohort_retention_report,
    "cohort_retention_curve": reports.cohort_retention_curve_report,
    "cohort_retention_approx": reports.cohort_retention_approx_report,
    "repeat_purchase_rate": reports.repeat_purchase_rate_report,
    "cohort_revenue": reports.cohort_revenue_report,
    "traffic_source_revenue": reports.traffic_source_revenue_report,
    "acquisition_quality": reports.acquisition_quality_report,
    "weekly_aov_growth": reports.weekly_aov_growth_report,
    "user_order_summary": reports.user_order_summary_report,
    "orphan_orders": reports.orphan_orders_report,
    "commerce_kpi_refresh": shop_jobs.commerce_kpi_refresh,
    "users_clean_ingest": shop_jobs.users_clean_ingest,
    "orders_clean_ingest": shop_jobs.orders_clean_ingest,
    # credit files
    "credit_xml_loan_states": credit_reports.xml_loan_states,
    "credit_xml_loan_states_fallbacks": credit_reports.xml_loan_states_fallbacks,
    "latest_loan_snapshot": credit_reports.latest_loans,
    "client_risk_report": credit_reports.risk_report,
    "client_risk_report_by_currency": credit_reports.risk_report_by_currency,
    "credit_xml_risk_report": credit_reports.xml_risk_report,
    "credit_xml_risk_report_fallbacks": credit_reports.xml_risk_report_fallbacks,
    "risk_report_csv_export": credit_reports.risk_report_csv,
    "credit_file_latest_delivery": credit_reports.latest_delivery,
    "credit_file_validation": credit_reports.file_validation,
    "credit_deals_raw": credit_reports.deals_raw,
    "credit_parse_quality": credit_reports.parse_quality,
    "client_risk_report_as_of": credit_reports.risk_report_as_of,
    "portfolio_risk_summary": credit_reports.portfolio_summary,
    "overdue_loans_30plus": credit_reports.overdue_30plus,
    "delinquency_episodes": credit_reports.delinquency_episodes,
    "loan_roll_rates": credit_reports.roll_rates,
    "client_scoring_dataset": credit_reports.scoring_dataset,
    "client_default_scores": credit_reports.default_scores,
    "loan_state_history": credit_reports.state_history,
    "credit_folder_load": credit_reports.folder_load,
    "loan_snapshot_upsert": credit_jobs.loan_snapshot_upsert,
    # conversion diagnostics
    "daily_visits": diagnostic_reports.daily_visits,
    "daily_conversion_by_platform": diagnostic_reports.daily_conversion_by_platform,
    "click_through_rate": diagnostic_reports.click_through_rate,
    "error_rate": diagnostic_reports.error_rate,
    "gateway_error_codes": diagnostic_reports.gateway_error_codes,
    "late_events_report": diagnostic_reports.late_events_report,
    "conversion_change": diagnostic_reports.conversion_change,
    "traffic_mix_effect": diagnostic_reports.traffic_mix_effect,
    "conversion_drop_alerts": diagnostic_reports.conversion_drop_alerts,
    "conversion_drop_investigation": diagnostic_reports.conversion_drop_investigation,
    "funnel": diagnostic_reports.funnel,
    "funnel_by_platform": diagnostic_reports.funnel_by_platform,
    "funnel_step_change": diagnostic_reports.funnel_step_change,
    "promotion_end_effect": diagnostic_reports.promotion_end_effect,
    "weekday_seasonality": diagnostic_reports.weekday_seasonality,
    "weekly_price_delivery_trend": diagnostic_reports.weekly_price_delivery_trend,
    "root_cause_report": root_cause.root_cause_report,
    "payment_error_recovery": diagnostic_reports.payment_error_recovery,
    "checkout_step_delay": diagnostic_reports.checkout_step_delay,
    # A/B tests
    "ab_exposure_units": experiment_reports.exposure_units,
    "ab_lift": experiment_reports.lift,
    "ab_significance": experiment_reports.significance,
    "ab_power": experiment_reports.power,
    "ab_duration": experiment_reports.duration,
    "ab_sample_ratio_mismatch": experiment_reports.sample_ratio_mismatch,
    "ab_segments": experiment_reports.segments_platform,
    "ab_segments_user_type": experiment_reports.segments_user_type,
    "ab_guardrails": experiment_reports.guardrails,
    "ab_revenue_test": experiment_reports.revenue_test,
    "time_to_purchase": experiment_reports.time_to_purchase,
    "time_to_purchase_approx": experiment_reports.time_to_purchase_approx,
    "ab_test_audit": experiment_reports.audit,
    "ab_button_ctr": experiment_reports.button_ctr,
    "ab_variant_conflicts": experiment_reports.variant_conflicts,
    # streaming ingestion
    "events_stream_ingest": stream_reports.events_stream_ingest,
    "orders_stream_weekly_aov": stream_reports.orders_stream_weekly_aov,
    "streaming_gateway_error_rate": stream_reports.streaming_gateway_error_rate,
    "visits_stream_daily_conversion": stream_reports.visits_stream_daily_conversion,
    "credit_files_stream_ingest": stream_reports.credit_files_stream_ingest,
}
