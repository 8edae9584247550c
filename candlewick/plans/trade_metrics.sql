SELECT * FROM supplied_trade_metrics
