"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from candlewick.plans import bars, features, fits, indicators, ingest, models, patterns, quality, report, store, strategy

JOBS = {
    "bars_current": bars.bars_current,
    "bars_scan": bars.bars_scan,
    "ticks_load": bars.ticks_load,
    "screen_trades": bars.screen_trades,
    "bars_from_ticks": bars.bars_from_ticks,
    "interval_bars": bars.interval_bars,
    "bollinger_latest": bars.bollinger_latest,
    "bars_resample": bars.bars_resample,
    "bars_range": bars.bars_range,
    "bars_lookback": bars.bars_lookback,
    "bars_tail": bars.bars_tail,
    "market_overview": bars.market_overview,
    "market_correlation": bars.market_correlation,
    "market_wide": bars.market_wide,
    "similar_history": bars.similar_history,
    "base_features": indicators.base_features,
    "bollinger": indicators.bollinger,
    "stochastic_williams": indicators.stochastic_williams,
    "volume_indicators": indicators.volume_indicators,
    "trend_levels": indicators.trend_levels,
    "ema": indicators.ema,
    "macd": indicators.macd,
    "rsi": indicators.rsi,
    "atr": indicators.atr,
    "indicator_periods": indicators.indicator_periods,
    "indicator_catalog": indicators.indicator_catalog,
    "feature_drift": indicators.feature_drift,
    "all_indicators": indicators.all_indicators,
    "signal_indicators": indicators.signal_indicators,
    "momentum_indicators": indicators.momentum_indicators,
    "volatility_indicators": indicators.volatility_indicators,
    "trend_indicators": indicators.trend_indicators,
    "indicator_snapshot": indicators.indicator_snapshot,
    "doji_patterns": patterns.doji_patterns,
    "hammer_patterns": patterns.hammer_patterns,
    "marubozu_patterns": patterns.marubozu_patterns,
    "two_bar_patterns": patterns.two_bar_patterns,
    "three_bar_patterns": patterns.three_bar_patterns,
    "all_patterns": patterns.all_patterns,
    "pattern_summary": patterns.pattern_summary,
    "pattern_outcomes": patterns.pattern_outcomes,
    "pattern_views": patterns.pattern_views,
    "quality_gate": quality.quality_gate,
    "clean_bars": quality.clean_bars,
    "cap_volume_approx": quality.cap_volume_approx,
    "series_metadata": quality.series_metadata,
    "bar_file_catalog": quality.bar_file_catalog,
    "symbol_resolve": quality.symbol_resolve,
    "features_store": store.features_store,
    "features_load": store.features_load,
    "indicators_store": store.indicators_store,
    "retention": store.retention,
    "table_stats": store.table_stats,
    "fit_results_merge": fits.fit_results_merge,
    "fit_metrics_update": fits.fit_metrics_update,
    "fit_results_best": fits.fit_results_best,
    "fit_results_summary": fits.fit_results_summary,
    "signal_pattern": strategy.signal_pattern,
    "trades": strategy.trades,
    "position_log": strategy.position_log,
    "equity_curve": strategy.equity_curve,
    "drawdown": strategy.drawdown,
    "return_metrics": strategy.return_metrics,
    "trade_metrics": strategy.trade_metrics,
    "portfolio_report": strategy.portfolio_report,
    "strategy_walk_forward": strategy.strategy_walk_forward,
    "feature_matrix": features.feature_matrix,
    "standardize_features": features.standardize_features,
    "cluster_scores": features.cluster_scores,
    "cluster_profile": features.cluster_profile,
    "regime_profile": features.regime_profile,
    "regime_transitions": features.regime_transitions,
    "regime_summary": features.regime_summary,
    "regime_align": features.regime_align,
    "signal_regime": features.signal_regime,
    "signal_cluster": features.signal_cluster,
    "signal_combined": features.signal_combined,
    "kmeans_clusters": models.kmeans_clusters,
    "kmeans_optimal_k": models.kmeans_optimal_k,
    "dbscan_clusters": models.dbscan_clusters,
    "time_segments": models.time_segments,
    "segment_kmeans": models.segment_kmeans,
    "pca_projection": models.pca_projection,
    "regimes_gmm": models.regimes_gmm,
    "regimes_pca_gmm": models.regimes_pca_gmm,
    "regime_fit_scores": models.regime_fit_scores,
    "regime_predict": models.regime_predict,
    "silhouette_sampled": models.silhouette_sampled,
    "cluster_comparison": models.cluster_comparison,
    "return_forecast": models.return_forecast,
    "register_symbol_models": models.register_symbol_models,
    "segment_dtw_silhouette": models.segment_dtw_silhouette,
    "strategy_report": report.strategy_report,
    "bars_csv_export": ingest.bars_csv_export,
    "redelivery_requests": ingest.redelivery_requests,
    "nightly_signals": ingest.nightly_signals,
    "bars_upsert_replay": ingest.bars_upsert_replay,
}

# Key columns of each job's result, used to compare results independent of order.
KEYS = {
    "bars_current": ("symbol", "bar_interval", "ts"),
    "bars_scan": ("symbol", "bar_interval", "ts"),
    "ticks_load": ("tick_id",),
    "screen_trades": ("tick_id",),
    "feature_drift": ("symbol", "indicator"),
    "return_forecast": ("symbol", "ts"),
    "bars_from_ticks": ("symbol", "ts"),
    "interval_bars": ("bar_interval", "symbol", "ts"),
    "bollinger_latest": ("symbol",),
    "bars_resample": ("symbol", "ts"),
    "bars_range": ("symbol", "bar_interval", "ts"),
    "bars_lookback": ("symbol", "bar_interval", "ts"),
    "bars_tail": ("symbol", "bar_interval", "ts"),
    "market_overview": ("symbol",),
    "market_correlation": ("symbol_a", "symbol_b"),
    "market_wide": ("ts",),
    "similar_history": ("symbol", "rank"),
    "base_features": ("symbol", "ts"),
    "bollinger": ("symbol", "ts"),
    "stochastic_williams": ("symbol", "ts"),
    "volume_indicators": ("symbol", "ts"),
    "trend_levels": ("symbol", "ts"),
    "ema": ("symbol", "ts"),
    "macd": ("symbol", "ts"),
    "rsi": ("symbol", "ts"),
    "atr": ("symbol", "ts"),
    "indicator_periods": ("symbol", "ts"),
    "indicator_catalog": ("indicator",),
    "all_indicators": ("symbol", "ts"),
    "signal_indicators": ("symbol", "ts"),
    "momentum_indicators": ("symbol", "ts"),
    "volatility_indicators": ("symbol", "ts"),
    "trend_indicators": ("symbol", "ts"),
    "indicator_snapshot": ("symbol", "ts"),
    "doji_patterns": ("symbol", "ts"),
    "hammer_patterns": ("symbol", "ts"),
    "marubozu_patterns": ("symbol", "ts"),
    "two_bar_patterns": ("symbol", "ts"),
    "three_bar_patterns": ("symbol", "ts"),
    "all_patterns": ("symbol", "ts"),
    "pattern_summary": ("symbol", "pattern"),
    "pattern_outcomes": ("pattern", "horizon"),
    "pattern_views": ("symbol", "ts"),
    "quality_gate": ("batch_id",),
    "clean_bars": ("symbol", "bar_interval", "ts"),
    "cap_volume_approx": ("symbol", "bar_interval", "ts"),
    "series_metadata": ("symbol", "bar_interval"),
    "bar_file_catalog": ("batch_id",),
    "symbol_resolve": ("raw_symbol",),
    "features_store": ("symbol", "ts", "feature_name"),
    "features_load": ("symbol", "ts"),
    "indicators_store": ("symbol", "ts", "feature_name"),
    "retention": ("cutoff",),
    "table_stats": ("bar_rows",),
    "fit_results_merge": ("model_name", "version"),
    "fit_metrics_update": ("model_name", "version", "metric"),
    "fit_results_best": ("model_name",),
    "fit_results_summary": ("model_type",),
    "signal_pattern": ("symbol", "ts"),
    "trades": ("run_id", "symbol", "trade_no"),
    "position_log": ("run_id", "symbol", "ts"),
    "equity_curve": ("run_id", "symbol", "ts"),
    "drawdown": ("run_id", "symbol", "ts"),
    "return_metrics": ("run_id", "symbol"),
    "trade_metrics": ("run_id", "symbol"),
    "portfolio_report": ("run_id",),
    "strategy_walk_forward": ("symbol",),
    "feature_matrix": ("symbol", "ts", "feature"),
    "standardize_features": ("symbol", "ts", "feature"),
    "cluster_scores": ("symbol",),
    "cluster_profile": ("cluster", "feature"),
    "regime_profile": ("regime", "feature"),
    "regime_transitions": ("from_regime", "to_regime"),
    "regime_summary": ("regime",),
    "regime_align": ("symbol", "ts"),
    "signal_regime": ("symbol", "ts"),
    "signal_cluster": ("symbol", "ts"),
    "signal_combined": ("symbol", "ts"),
    "kmeans_clusters": ("symbol", "ts"),
    "kmeans_optimal_k": ("k",),
    "dbscan_clusters": ("symbol", "ts"),
    "time_segments": ("symbol", "start_ts"),
    "segment_kmeans": ("symbol", "ts"),
    "pca_projection": ("symbol", "ts"),
    "regimes_gmm": ("symbol", "ts"),
    "regimes_pca_gmm": ("symbol", "ts"),
    "regime_fit_scores": ("k",),
    "regime_predict": ("symbol", "ts"),
    "silhouette_sampled": ("points",),
    "cluster_comparison": ("method",),
    "register_symbol_models": ("model_name",),
    "segment_dtw_silhouette": ("points",),
    "strategy_report": ("run_id", "symbol"),
    "bars_csv_export": ("file_name",),
    "redelivery_requests": ("symbol", "bar_interval", "from_ts"),
    "nightly_signals": ("symbol",),
    "bars_upsert_replay": ("symbol", "bar_interval", "ts"),
}
