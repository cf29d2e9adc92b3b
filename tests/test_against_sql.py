"""Compare every exact report with its reference SQL query on the sample tables and the edge-case tables."""

import pytest

from racketlab.plans import (
    experiments,
    experiments_sql,
    exploration,
    exploration_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    recordings,
    recordings_sql,
    result_store,
    splits,
    splits_sql,
    undeclared,
    undeclared_sql,
)
from racketlab.streaming import figures_sql, monitoring, swings
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL_BY_JOB = {
    undeclared.csv_schema_inference: undeclared_sql.FILE_COLUMN_TYPES,
    preparation.swing_preprocess: preparation_sql.PROCESSED_SWINGS,
    preparation.clean_physical_swings: preparation_sql.CLEAN_PHYSICAL_SWINGS,
    preparation.duplicate_columns: preparation_sql.DUPLICATE_COLUMNS,
    preparation.category_vocabulary: preparation_sql.CATEGORY_VOCABULARY,
    preparation.scaler_parameters: preparation_sql.SCALER_PARAMETERS,
    preparation.preprocess_validation: preparation_sql.PREPROCESS_VALIDATION,
    preparation.preprocess_train_fitted: preparation_sql.TRAIN_FITTED_SWINGS,
    preparation.feature_availability: preparation_sql.FEATURE_AVAILABILITY,
    exploration.exploratory_report: exploration_sql.DATASET_SUMMARY,
    exploration.missing_values: exploration_sql.MISSING_VALUES,
    exploration.class_distribution: exploration_sql.CLASS_DISTRIBUTION,
    exploration.player_size_histogram: exploration_sql.PLAYER_SIZE_HISTOGRAM,
    exploration.player_class_counts: exploration_sql.PLAYER_CLASS_COUNTS,
    exploration.describe_features: exploration_sql.FEATURE_DESCRIPTIONS,
    exploration.class_feature_stats: exploration_sql.CLASS_FEATURE_STATS,
    exploration.feature_separability: exploration_sql.FEATURE_SEPARABILITY,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.high_correlation_pairs: exploration_sql.HIGH_CORRELATION_PAIRS,
    exploration.feature_histograms: exploration_sql.FEATURE_HISTOGRAMS,
    exploration.class_boxplots: exploration_sql.CLASS_BOXPLOTS,
    splits.saved_split_audit: splits_sql.SPLIT_AUDIT,
    splits.split_class_balance: splits_sql.SPLIT_CLASS_BALANCE,
    recordings.swing_feature_extraction: recordings_sql.SWING_FEATURES,
    recordings.sample_outlier_filter: recordings_sql.VALID_SAMPLES,
    recordings.recording_axis_stats: recordings_sql.AXIS_STATISTICS,
    recordings.recording_entropy: recordings_sql.AXIS_ENTROPIES,
    recordings.recording_spectrum: recordings_sql.SPECTRA,
    recordings.recording_dominant_frequency: recordings_sql.DOMINANT_FREQUENCIES,
    quality.confusion_matrices: quality_sql.CONFUSION_MATRICES,
    quality.classification_report: quality_sql.CLASSIFICATION_REPORT,
    quality.evaluation_documents: quality_sql.EVALUATION_DOCUMENTS,
    quality.roc_auc_one_vs_rest: quality_sql.ROC_AUC_ONE_VS_REST,
    quality.roc_auc_one_vs_one: quality_sql.ROC_AUC_ONE_VS_ONE,
    quality.roc_curves: quality_sql.ROC_CURVES,
    quality.precision_recall_curves: quality_sql.PRECISION_RECALL_CURVES,
    quality.precision_recall_areas: quality_sql.PRECISION_RECALL_AUC,
    quality.calibration_curves: quality_sql.CALIBRATION_CURVES,
    quality.calibration_errors: quality_sql.CALIBRATION_ERRORS,
    quality.prediction_decisions: quality_sql.PREDICTED_LABELS,
    quality.uncertainty_summary: quality_sql.UNCERTAINTY_SUMMARY,
    quality.uncertainty_histograms: quality_sql.UNCERTAINTY_HISTOGRAMS,
    quality.player_error_analysis: quality_sql.PLAYER_ERRORS,
    quality.model_head_to_head: quality_sql.PAIRWISE_MODEL_COMPARISON,
    experiments.model_results_load: experiments_sql.RESULT_INVENTORY,
    experiments.timing_comparison: experiments_sql.TIMING_RANKS,
    experiments.trial_table_export: experiments_sql.TYPED_TRIALS,
    experiments.grid_search_summary: experiments_sql.GRID_SUMMARY,
    experiments.tuning_history: experiments_sql.TUNING_HISTORIES,
    experiments.best_trials: experiments_sql.BEST_TRIALS,
    experiments.boosting_learning_rate_trace: experiments_sql.LEARNING_RATE_TRACES,
    experiments.forest_error_curve: experiments_sql.FOREST_ERROR_CURVES,
    experiments.forest_error_plateau: experiments_sql.FOREST_ERROR_PLATEAUS,
    experiments.top_importances: experiments_sql.TOP_IMPORTANCES,
    experiments.top_coefficients: experiments_sql.TOP_COEFFICIENTS,
    experiments.combined_importance: experiments_sql.COMBINED_IMPORTANCES,
    experiments.diverse_feature_selection: experiments_sql.DIVERSE_FEATURES,
    result_store.model_results_upsert: experiments_sql.CURRENT_RESULTS,
    result_store.model_track_records: experiments_sql.MODEL_PERFORMANCE_STATS,
    swings.stream_preprocess: preparation_sql.PROCESSED_SWINGS,
    swings.stream_feature_profile: figures_sql.DAILY_FEATURE_PROFILE,
    monitoring.stream_recording_features: figures_sql.RECORDING_SUMMARIES,
    monitoring.stream_daily_metrics: figures_sql.DAILY_METRICS,
}


@pytest.mark.parametrize(
    "report", REFERENCE_SQL_BY_JOB, ids=lambda report: report.__name__
)
def test_report_matches_reference_sql_on_sample_tables(spark, data, report):
    assert_same_rows(report(spark, data), run_sql(REFERENCE_SQL_BY_JOB[report], data))


@pytest.mark.parametrize(
    "report", REFERENCE_SQL_BY_JOB, ids=lambda report: report.__name__
)
def test_report_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_data, eager_slicing, report
):
    assert_same_rows(
        report(spark, awkward_data), run_sql(REFERENCE_SQL_BY_JOB[report], awkward_data)
    )
