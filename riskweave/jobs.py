"""Job registry, keyed by name. Each job takes a session and the input table directory, and returns a DataFrame."""

from riskweave.plans import (
    answers,
    credit,
    dashboard,
    explanations,
    fraud,
    ingestion,
    integrity,
    macro,
    market,
    market_update,
    outage,
    release,
    reports,
    rescoring,
    rollout,
    run,
    stress,
    training,
    validation,
)
from riskweave.streaming import borrowers as borrower_streams
from riskweave.streaming import market as market_streams
from riskweave.streaming import transactions as transaction_streams

JOBS = {
    job.__name__: job
    for job in (
        run.risk_run,
        run.run_summary,
        run.retraining_run,
        dashboard.dashboard_refresh,
        rescoring.delivery_rescoring_run,
        rollout.model_rollout,
        rollout.model_validation_record,
        answers.finished_run_answers,
        answers.serve_answers,
        answers.serve_lookup,
        answers.serve_dashboard,
        ingestion.land_files,
        ingestion.ingest_borrower_files,
        ingestion.ingest_transaction_files,
        ingestion.ingest_price_files,
        ingestion.delivery_audit,
        ingestion.rejected_lines,
        ingestion.merge_borrower_deliveries,
        ingestion.merge_transaction_deliveries,
        ingestion.refresh_price_store,
        ingestion.ingest_bank_series,
        ingestion.ingest_indicator_payloads,
        ingestion.align_indicator_series,
        market_update.market_update_run,
        market.market_monitor,
        market.market_risk,
        market.daily_returns,
        market.rolling_volatility,
        market.price_drawdown,
        market.trend_signals,
        market.return_alert_history,
        macro.latest_macro_values,
        macro.rolling_inflation,
        macro.monthly_unemployment,
        macro.forecast_histories,
        macro.arima_forecast,
        macro.linear_forecast,
        macro.macro_forecast,
        macro.macro_context,
        macro.indexed_transaction_amounts,
        credit.borrower_features,
        credit.feature_matrix,
        credit.standardize_features,
        credit.score_borrowers,
        credit.scored_csv_export,
        credit.portfolio_kpis,
        credit.risk_by_region,
        credit.pd_histogram,
        credit.riskiest_borrowers,
        credit.feature_importance,
        stress.macro_interactions,
        stress.stress_borrowers,
        stress.scenario_scores,
        stress.stress_risk_migration,
        stress.shock_attribution,
        stress.stress_test_run,
        training.stratified_split,
        training.calibration_folds,
        training.walk_forward_folds,
        training.background_sample,
        training.training_data_fingerprint,
        training.fit_logistic,
        training.calibrated_logistic_scores,
        training.fit_boosted_trees,
        training.walk_forward_auc,
        training.train_credit_model,
        training.train_fraud_detector,
        validation.ranking_metrics,
        validation.precision_recall_curve,
        validation.f2_threshold,
        validation.isotonic_calibration,
        validation.vintage_backtest,
        validation.approx_feature_auc,
        explanations.explain_portfolio,
        explanations.contribution_matrix,
        explanations.borrower_main_factors,
        explanations.rejection_reasons,
        explanations.factor_ranking_by_risk,
        reports.borrower_reports,
        reports.riskiest_borrower_reports,
        reports.requested_reports,
        reports.unmatched_requests,
        reports.borrower_lookup,
        reports.report_prompts,
        reports.generate_narratives,
        outage.reports_during_outage,
        reports.portfolio_report,
        fraud.transaction_features,
        fraud.fraud_rule_scores,
        fraud.isolation_scores,
        fraud.score_transactions,
        fraud.fraud_kpis,
        fraud.fraud_by_merchant,
        fraud.fraud_by_hour,
        fraud.fraud_label_backtest,
        fraud.borrower_fraud_alerts,
        fraud.decisions_with_fraud_alerts,
        fraud.approx_amount_quantiles,
        fraud.approx_active_accounts,
        integrity.model_store_integrity,
        release.export_release,
        transaction_streams.stream_fraud_scoring,
        transaction_streams.stream_hourly_rule_alerts,
        transaction_streams.stream_borrower_rule_alerts,
        borrower_streams.stream_borrower_decisions,
        market_streams.stream_market_monitor,
    )
}
