"""Named jobs of the library, for the command line and the test suite.

``JOBS`` maps a job name to its function of (spark, base_dir); ``KEYS`` gives
the columns that identify one output row.
"""

from __future__ import annotations

from credence.streaming import feeds
from credence.plans import rollup_upsert
from credence.plans import (application, bureau, credit_card, drift, feature_jobs, filters, installments, loading,
                            modeling, overview, panel, pos_cash, preparation, previous, profiling, scoring,
                            training, trends)

JOBS = {
    "application_clean": application.application_clean,
    "application_derived_features": application.application_derived_features,
    "label_table_extract": application.label_table_extract,
    "raw_table_load": loading.raw_table_load,
    "previous_derived_features": previous.previous_derived_features,
    "one_hot_encode_previous": previous.one_hot_encode_previous,
    "previous_wide_rollup": previous.previous_wide_rollup,
    "previous_applicant_rollup": previous.previous_applicant_rollup,
    "previous_status_group_totals": previous.previous_status_group_totals,
    "bureau_balance_credit_summary": bureau.bureau_balance_credit_summary,
    "bureau_credit_derived_features": bureau.bureau_credit_derived_features,
    "bureau_applicant_rollup": bureau.bureau_applicant_rollup,
    "pos_monthly_features": pos_cash.pos_monthly_features,
    "pos_latest_snapshot": pos_cash.pos_latest_snapshot,
    "pos_cash_applicant_rollup": pos_cash.pos_cash_applicant_rollup,
    "pos_customer_summary": pos_cash.pos_customer_summary,
    "pos_loan_profile": pos_cash.pos_loan_profile,
    "pos_applicant_profile": pos_cash.pos_applicant_profile,
    "installment_row_features": installments.installment_row_features,
    "installment_loan_due_summary": installments.installment_loan_due_summary,
    "installment_applicant_rollup": installments.installment_applicant_rollup,
    "installment_global_counts": installments.installment_global_counts,
    "credit_card_monthly_features": credit_card.credit_card_monthly_features,
    "credit_card_applicant_rollup": credit_card.credit_card_applicant_rollup,
    "applicant_history_coverage": overview.applicant_history_coverage,
    "applicant_overview": overview.applicant_overview,
    "column_profile": profiling.column_profile,
    "duplicate_row_count": profiling.duplicate_row_count,
    "numeric_describe": profiling.numeric_describe,
    "value_frequencies": profiling.value_frequencies,
    "equal_width_histogram": profiling.equal_width_histogram,
    "box_stats_by_label": profiling.box_stats_by_label,
    "density_by_label": profiling.density_by_label,
    "category_by_label": profiling.category_by_label,
    "flag_count_distribution": profiling.flag_count_distribution,
    "winsorize_snapshot": profiling.winsorize_snapshot,
    "schema_narrowing": profiling.schema_narrowing,
    "dummy_column_names": profiling.dummy_column_names,
    "approx_quantile_bin_edges": profiling.approx_quantile_bin_edges,
    "approx_describe_payments": profiling.approx_describe_payments,
    "approx_distinct_categories": profiling.approx_distinct_categories,
    "constant_feature_filter": filters.constant_feature_filter,
    "missing_share_filter": filters.missing_share_filter,
    "numeric_variance_filter": filters.numeric_variance_filter,
    "category_share_variance_filter": filters.category_share_variance_filter,
    "correlation_filter": filters.correlation_filter,
    "quantile_bin_edges": scoring.quantile_bin_edges,
    "woe_score_fit": scoring.woe_score_fit,
    "woe_score_apply": scoring.woe_score_apply,
    "quantile_information_value": scoring.quantile_information_value,
    "monotone_quantile_bins": scoring.monotone_quantile_bins,
    "category_risk_groups": scoring.category_risk_groups,
    "impute_and_standardize": scoring.impute_and_standardize,
    "single_feature_gini": scoring.single_feature_gini,
    "score_classification_report": scoring.score_classification_report,
    "balanced_class_weights": scoring.balanced_class_weights,
    "stratified_folds": scoring.stratified_folds,
    "logistic_fit": modeling.logistic_fit,
    "logistic_cross_validation": modeling.logistic_cross_validation,
    "logistic_score": modeling.logistic_score,
    "forest_importance_selection": modeling.forest_importance_selection,
    "boosted_importance_selection": modeling.boosted_importance_selection,
    "split_count_selection": modeling.split_count_selection,
    "top_features": modeling.top_features,
    "application_feature_job": feature_jobs.application_feature_job,
    "bureau_feature_job": feature_jobs.bureau_feature_job,
    "previous_feature_job": feature_jobs.previous_feature_job,
    "pos_cash_feature_job": feature_jobs.pos_cash_feature_job,
    "installment_feature_job": feature_jobs.installment_feature_job,
    "credit_card_feature_job": feature_jobs.credit_card_feature_job,
    "optimal_binning_fit": feature_jobs.optimal_binning_fit,
    "binned_woe_transform": feature_jobs.binned_woe_transform,
    "information_value_selection": feature_jobs.information_value_selection,
    "feature_table_assembly": training.feature_table_assembly,
    "train_and_score": training.train_and_score,
    "installment_stream_loan_totals": feeds.installment_stream_loan_totals,
    "pos_stream_latest_status": feeds.pos_stream_latest_status,
    "bureau_balance_stream_status_counts": feeds.bureau_balance_stream_status_counts,
    "card_stream_overlimit_alerts": feeds.card_stream_overlimit_alerts,
    "previous_rollup_upsert": rollup_upsert.previous_rollup_upsert,
    "saved_preparation_replay": preparation.saved_preparation_replay,
    "peak_valley_binning": trends.peak_valley_binning,
    "instalment_settlement_stream": feeds.instalment_settlement_stream,
    "applicant_month_panel": panel.applicant_month_panel,
    "arrears_roll_rates": panel.arrears_roll_rates,
    "skewed_applicant_windows": bureau.skewed_applicant_windows,
    "value_share_selection": drift.value_share_selection,
    "applicant_drift_report": drift.applicant_drift_report,
    "feature_job_iv_report": feature_jobs.feature_job_iv_report,
}

KEYS = {
    "application_clean": ["SK_ID_CURR"],
    "application_derived_features": ["SK_ID_CURR"],
    "label_table_extract": ["SK_ID_CURR"],
    "raw_table_load": ["table"],
    "previous_derived_features": ["SK_ID_PREV"],
    "one_hot_encode_previous": ["SK_ID_PREV", "dummy"],
    "previous_wide_rollup": ["SK_ID_CURR", "feature", "stat"],
    "previous_applicant_rollup": ["SK_ID_CURR"],
    "previous_status_group_totals": ["SK_ID_PREV"],
    "bureau_balance_credit_summary": ["SK_ID_BUREAU"],
    "bureau_credit_derived_features": ["SK_ID_BUREAU"],
    "bureau_applicant_rollup": ["SK_ID_CURR", "feature", "stat"],
    "pos_monthly_features": ["SK_ID_PREV", "MONTHS_BALANCE"],
    "pos_latest_snapshot": ["SK_ID_CURR", "SK_ID_PREV"],
    "pos_cash_applicant_rollup": ["SK_ID_CURR", "feature", "stat"],
    "pos_customer_summary": ["SK_ID_CURR"],
    "pos_loan_profile": ["SK_ID_PREV"],
    "pos_applicant_profile": ["SK_ID_CURR"],
    "installment_row_features": None,
    "installment_loan_due_summary": ["SK_ID_PREV"],
    "installment_applicant_rollup": ["SK_ID_CURR", "feature", "stat"],
    "installment_global_counts": None,
    "credit_card_monthly_features": ["SK_ID_PREV", "MONTHS_BALANCE"],
    "credit_card_applicant_rollup": ["SK_ID_CURR", "feature", "stat"],
    "applicant_history_coverage": ["SK_ID_CURR"],
    "applicant_overview": ["SK_ID_CURR"],
    "column_profile": ["table_name", "column_name"],
    "duplicate_row_count": ["table_name"],
    "numeric_describe": ["column_name"],
    "value_frequencies": ["table_name", "column_name", "value"],
    "equal_width_histogram": ["column_name", "bin"],
    "box_stats_by_label": ["column_name", "TARGET"],
    "density_by_label": ["column_name", "TARGET", "point"],
    "category_by_label": ["NAME_CONTRACT_STATUS", "TARGET"],
    "flag_count_distribution": ["measure", "count_value"],
    "winsorize_snapshot": ["SK_ID_PREV", "column_name"],
    "schema_narrowing": ["table_name", "column_name"],
    "dummy_column_names": ["table_name", "source_column", "value"],
    "approx_quantile_bin_edges": ["column_name", "k"],
    "approx_describe_payments": ["column_name"],
    "approx_distinct_categories": ["column_name"],
    "constant_feature_filter": ["candidate"],
    "missing_share_filter": ["column_name"],
    "numeric_variance_filter": ["column_name"],
    "category_share_variance_filter": ["column_name"],
    "correlation_filter": ["column_name"],
    "quantile_bin_edges": ["feature", "bin_index"],
    "woe_score_fit": ["feature", "level"],
    "woe_score_apply": ["SK_ID_CURR", "feature"],
    "quantile_information_value": ["feature", "bin"],
    "monotone_quantile_bins": ["feature", "run_index"],
    "category_risk_groups": ["column", "category"],
    "impute_and_standardize": ["SK_ID_CURR", "feature"],
    "single_feature_gini": ["feature"],
    "score_classification_report": ["label"],
    "balanced_class_weights": ["TARGET"],
    "stratified_folds": ["SK_ID_CURR"],
    "logistic_fit": ["feature"],
    "logistic_cross_validation": ["fold"],
    "logistic_score": ["SK_ID_CURR"],
    "forest_importance_selection": ["feature"],
    "boosted_importance_selection": ["feature"],
    "split_count_selection": ["feature"],
    "top_features": ["rank"],
    "application_feature_job": ["SK_ID_CURR", "feature"],
    "bureau_feature_job": ["SK_ID_CURR", "feature"],
    "previous_feature_job": ["SK_ID_CURR", "feature"],
    "pos_cash_feature_job": ["SK_ID_CURR", "feature"],
    "installment_feature_job": ["SK_ID_CURR", "feature"],
    "credit_card_feature_job": ["SK_ID_CURR", "feature"],
    "optimal_binning_fit": ["source", "feature", "bin"],
    "binned_woe_transform": ["source", "SK_ID_CURR", "feature"],
    "information_value_selection": ["source", "feature"],
    "feature_table_assembly": ["SK_ID_CURR"],
    "train_and_score": ["SK_ID_CURR"],
    "installment_stream_loan_totals": ["SK_ID_PREV"],
    "pos_stream_latest_status": ["SK_ID_CURR", "SK_ID_PREV"],
    "bureau_balance_stream_status_counts": ["SK_ID_BUREAU"],
    "card_stream_overlimit_alerts": ["SK_ID_PREV", "MONTHS_BALANCE"],
    "previous_rollup_upsert": ["SK_ID_CURR"],
    "saved_preparation_replay": ["SK_ID_CURR", "source", "feature"],
    "peak_valley_binning": ["feature", "trend"],
    "instalment_settlement_stream": ["INSTALMENT_ID"],
    "applicant_month_panel": ["SK_ID_CURR", "MONTHS_BALANCE"],
    "arrears_roll_rates": ["from_status", "to_status"],
    "skewed_applicant_windows": ["CREDIT_ID"],
    "value_share_selection": ["column_name"],
    "applicant_drift_report": ["feature"],
    "feature_job_iv_report": ["job", "feature", "form"],
}
