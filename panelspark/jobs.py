"""Job registry, keyed by name. Each job takes a session and a data folder and returns a result."""

from panelspark.analysis import (
    goal_attainment,
    group_differences,
    literacy,
    redundancy,
    scores,
    separation,
    surroundings,
)
from panelspark.audits import (
    columns,
    coverage,
    grain,
    joins,
    leakage,
    overview,
    source_quality,
)
from panelspark.models import (
    ablation,
    agreement,
    baselines,
    expected_rate,
    importance,
    inputs,
    rate,
    rate_selection,
    risk,
    risk_validation,
    scoring,
    segments,
    shortfall,
    student_scores,
    tuning,
)
from panelspark.plans import (
    census,
    class_sizes,
    development,
    goals,
    landed_files,
    panel,
    population,
    prepare,
    reload,
    results,
    socioeconomic,
    students,
)
from panelspark.streaming import deliveries, live_tables

_ALL_JOBS = (
    landed_files.student_files_to_bronze,
    landed_files.indicator_files_to_bronze,
    landed_files.class_size_sheets_to_bronze,
    census.series_responses_to_bronze,
    students.students_silver,
    students.students_gold,
    goals.municipal_goals_silver,
    goals.state_goals_silver,
    goals.goal_publications_merge,
    results.municipality_results_gold,
    results.state_results_gold,
    census.census_structure_silver,
    population.population_gold,
    population.population_guarded_run,
    class_sizes.class_size_municipal_gold,
    class_sizes.class_size_regional_gold,
    socioeconomic.socioeconomic_index_gold,
    development.development_indicators_gold,
    prepare.prepare_all_sources,
    reload.year_partition_reload,
    census.category_name_resolution,
    panel.municipality_targets,
    panel.model_matrix,
    prepare.analytic_base,
    prepare.publish_analytic_base,
    panel.municipality_year_panel,
    source_quality.student_quality_report,
    source_quality.results_quality_report,
    source_quality.population_quality_report,
    source_quality.context_quality_report,
    source_quality.cell_coercion_report,
    source_quality.delivery_year_coherence,
    source_quality.population_jumps,
    source_quality.census_identity_checks,
    joins.join_fanout_audit,
    joins.join_match_rates,
    grain.grain_audit,
    grain.target_validity,
    grain.student_id_stability,
    leakage.split_leakage,
    coverage.panel_presence_patterns,
    coverage.panel_turnover,
    coverage.goal_coverage,
    joins.level_rate_agreement,
    joins.lag_reconciliation,
    grain.grain_ceiling,
    columns.context_column_profile,
    columns.context_distribution_profile,
    grain.context_constancy,
    grain.distinct_feature_vectors,
    leakage.leakage_screen,
    overview.exploratory_audit_report,
    columns.presence_flag_audit,
    redundancy.feature_selection,
    redundancy.context_spearman_matrix,
    redundancy.redundancy_clusters,
    redundancy.source_correlation_blocks,
    redundancy.indicator_pearson_matrix,
    literacy.literacy_by_group,
    scores.score_distribution,
    scores.score_histogram,
    literacy.sample_size_noise,
    literacy.risk_cut_sweep,
    goal_attainment.goal_classification,
    goal_attainment.goal_attainment_by_state,
    goal_attainment.level_goal_crosstab,
    literacy.change_decomposition,
    goal_attainment.status_transitions,
    literacy.population_size_profile,
    group_differences.welch_anova,
    group_differences.pairwise_welch_holm,
    separation.class_separation_tests,
    separation.class_mean_differences,
    separation.state_controlled_correlation,
    scores.approx_distinct_counts,
    scores.approx_score_quantiles,
    scores.seeded_student_sample,
    surroundings.context_quartiles_by_label,
    surroundings.context_histograms,
    surroundings.context_drift,
    surroundings.municipal_rate_correlations,
    surroundings.territory_context_profile,
    rate.rate_forecast,
    risk.literacy_risk_ranking,
    risk.goal_risk_ranking,
    expected_rate.binomial_rate_model,
    expected_rate.combined_risk_priority,
    scoring.saved_model_scoring,
    shortfall.forecast_shortfall_ranking,
    student_scores.student_score_forecast,
    baselines.rate_baselines,
    baselines.goal_rule_baseline,
    baselines.precision_recall_curve,
    inputs.predictor_preparation,
    inputs.student_feature_matrix,
    inputs.fold_assignment,
    rate.linear_rate_models,
    rate_selection.rate_model_comparison,
    rate_selection.forest_parameter_search,
    rate_selection.state_grouped_validation,
    tuning.state_grouped_tuning,
    risk_validation.risk_classifier_comparison,
    risk_validation.out_of_fold_scores,
    risk_validation.threshold_sweep,
    rate.forecast_error_report,
    risk_validation.classifier_drift,
    risk_validation.score_calibration,
    risk.priority_list_by_state,
    risk.risk_coefficients,
    importance.permutation_importance,
    importance.shapley_attribution,
    importance.importance_concordance,
    importance.binomial_model_explanation,
    expected_rate.dedicated_versus_derived_risk,
    ablation.source_ablation,
    agreement.cross_method_agreement,
    segments.municipality_kmeans_sweep,
    segments.hierarchical_municipality_clusters,
    segments.municipality_pca_projection,
    ablation.pruning_cost,
    live_tables.stream_students_gold,
    live_tables.stream_lagged_enrichment,
    live_tables.stream_goal_monitor,
    deliveries.stream_delivery_quality,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
