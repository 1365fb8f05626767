"""Tests that every query expressible in SQL matches the DuckDB result in both values and types."""

import pytest

from riskspark.queries import (
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    labels,
    labels_sql,
    profiles,
    profiles_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = {
    ingest.load_transactions: ingest_sql.LOADED_TRANSACTIONS,
    ingest.prepare_features: ingest_sql.LOADED_CUSTOMER_FEATURES,
    ingest.validate_export_files: ingest_sql.FILE_VERDICTS,
    ingest.parse_timestamps: ingest_sql.PARSED_TIMES,
    features.time_features: features_sql.TIME_FEATURES,
    features.customer_features: features_sql.CUSTOMER_FEATURES,
    features.rfm: features_sql.RFM,
    features.rfm_snapshot: features_sql.RFM_SNAPSHOT,
    features.fraud_stats: features_sql.FRAUD_STATS,
    features.behaviour_patterns: features_sql.BEHAVIOUR_PATTERNS,
    features.customer_feature_correlation: features_sql.CUSTOMER_FEATURE_CORRELATION,
    features.dominant_customers: features_sql.DOMINANT_CUSTOMERS,
    features.customer_features_incremental: features_sql.CUSTOMER_FEATURES,
    features.rfm_backfill: features_sql.MONTH_END_RFM,
    labels.training_dataset: labels_sql.TRAINING_DATASET,
    labels.behaviour_label: labels_sql.BEHAVIOUR_LABEL,
    labels.label_distribution: labels_sql.LABEL_DISTRIBUTION,
    labels.attach_supplied_labels: labels_sql.SUPPLIED_LABELS,
    labels.label_migration: labels_sql.LABEL_MIGRATION,
    labels.high_risk_exposure: labels_sql.HIGH_RISK_EXPOSURE,
    labels.segment_risk_scores: labels_sql.SEGMENT_RISK_SCORES,
    profiles.profile_report: profiles_sql.COLUMN_SUMMARY,
    profiles.profile_headline: profiles_sql.HEADLINE,
    profiles.profile_overview: profiles_sql.OVERVIEW,
    profiles.profile_missing: profiles_sql.MISSING_VALUES,
    profiles.profile_numeric: profiles_sql.NUMERIC_SUMMARY,
    profiles.profile_shape: profiles_sql.SHAPE,
    profiles.profile_box: profiles_sql.BOX_PLOTS,
    profiles.profile_outliers: profiles_sql.OUTLIER_SUMMARY,
    profiles.profile_histogram: profiles_sql.HISTOGRAMS,
    profiles.outlier_rows: profiles_sql.OUTLIER_ROWS,
    profiles.profile_cardinality: profiles_sql.CARDINALITY,
    profiles.profile_value_counts: profiles_sql.VALUE_COUNTS,
    profiles.top_categories: profiles_sql.TOP_CATEGORIES,
    profiles.profile_concentration: profiles_sql.CONCENTRATION,
    profiles.profile_correlation: profiles_sql.CORRELATIONS,
    profiles.top_correlations: profiles_sql.STRONG_CORRELATIONS,
    profiles.fraud_by_amount_band: profiles_sql.FRAUD_BY_AMOUNT_BAND,
    encoding.feature_matrix: encoding_sql.FEATURE_MATRIX,
    encoding.impute_median: encoding_sql.MEDIAN_IMPUTED,
    encoding.standard_scale: encoding_sql.STANDARDISED,
    encoding.impute_mode: encoding_sql.MODE_IMPUTED,
    encoding.one_hot: encoding_sql.ONE_HOT,
    encoding.monotonic_bins: encoding_sql.MONOTONIC_BINS,
    encoding.woe_table: encoding_sql.WOE_TABLE,
    encoding.woe_features: encoding_sql.LABELLED_WOE_FEATURES,
    encoding.woe_encode_customers: encoding_sql.CURRENT_WOE_FEATURES,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    evaluation.compare_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.record_runs: evaluation_sql.RUN_RECORDS,
    evaluation.risk_decision: evaluation_sql.RISK_DECISIONS,
    scoring.latest_model: scoring_sql.SERVING_MODEL,
    scoring.validate_requests: scoring_sql.CHECKED_REQUESTS,
    scoring.score_batch: scoring_sql.RESPONSES,
    scoring.score_customers: scoring_sql.CUSTOMER_SCORES,
    scoring.backtest_saved_models: scoring_sql.BACKTEST,
    scoring.logistic_score_reasons: scoring_sql.LOGISTIC_REASONS,
    scoring.forest_score_reasons: scoring_sql.FOREST_REASONS,
    scoring.model_disagreement: scoring_sql.MODEL_DISAGREEMENT,
    scoring.request_drift: scoring_sql.REQUEST_DRIFT,
    scoring.score_export_files: scoring_sql.EXPORTED_CUSTOMER_SCORES,
    scoring.verify_request_file: scoring_sql.VERIFIED_REQUESTS,
    scoring.replay_decisions: scoring_sql.REPLAYED_DECISIONS,
    labels.proxy_label_outcomes: labels_sql.LABEL_OUTCOMES,
    evaluation.model_gap_significance: evaluation_sql.AUC_GAPS,
    encoding.cap_amounts: encoding_sql.CAPPED_AMOUNTS,
    streams.ingest_stream: ingest_sql.FILE_TOTALS,
    streams.rfm_stream: features_sql.RFM,
    streams.behaviour_score_stream: labels_sql.BEHAVIOUR_SCORES,
    streams.fraud_daily_stream: streams_sql.DAILY_FRAUD,
    streams.score_stream: scoring_sql.RESPONSES,
    streams.latest_score_stream: streams_sql.LATEST_DECISIONS,
    streams.request_health_stream: streams_sql.HOURLY_HEALTH,
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), QUERIES_WITH_SQL[query], data_dir)
