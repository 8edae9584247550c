SELECT * FROM tick_bars
