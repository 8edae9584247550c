SELECT run_id, symbol, ts, value, close AS price FROM supplied_values
