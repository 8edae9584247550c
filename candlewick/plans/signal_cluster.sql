SELECT h.symbol, h.ts, l.label AS cluster,
       (CASE WHEN l.label = 0 THEN 1 WHEN l.label = 1 THEN -1 ELSE 0 END)::INT AS signal
FROM hourly_bars h
LEFT JOIN (SELECT DISTINCT c.symbol, c.ts, lr.label FROM cluster_standardised c JOIN labelled_rows lr USING (symbol, ts)) l
  USING (symbol, ts)
