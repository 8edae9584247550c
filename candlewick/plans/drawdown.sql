SELECT * FROM supplied_drawdown
