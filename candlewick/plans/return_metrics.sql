SELECT * FROM supplied_return_metrics
