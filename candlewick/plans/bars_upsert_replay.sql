SELECT * FROM stored_bars
