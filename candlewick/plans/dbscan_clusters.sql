WITH RECURSIVE pts AS (
  SELECT symbol, ts, list(z ORDER BY feature) AS vec, row_number() OVER (ORDER BY ts, symbol) AS id
  FROM cluster_standardised GROUP BY symbol, ts
), near AS (
  SELECT a.id AS i, b.id AS j FROM pts a JOIN pts b ON list_distance(a.vec, b.vec) <= 0.5
), counts AS (
  SELECT i AS id, count(*) AS neighbours FROM near GROUP BY i
), cores AS (
  SELECT id FROM counts WHERE neighbours >= 5
), links AS (
  SELECT n.i, n.j FROM near n JOIN cores c1 ON n.i = c1.id JOIN cores c2 ON n.j = c2.id
), reach(id, comp) AS (
  SELECT id, id FROM cores
  UNION
  SELECT l.j, r.comp FROM reach r JOIN links l ON l.i = r.id
), components AS (
  SELECT id, min(comp) AS comp FROM reach GROUP BY id
), numbered AS (
  SELECT comp, (row_number() OVER (ORDER BY comp) - 1)::INT AS cluster FROM (SELECT DISTINCT comp FROM components)
), core_label AS (
  SELECT c.id, n.cluster FROM components c JOIN numbered n USING (comp)
), border AS (
  SELECT n.i AS id, min(cl.cluster) AS cluster FROM near n JOIN core_label cl ON n.j = cl.id GROUP BY n.i
)
SELECT p.symbol, p.ts, coalesce(cl.cluster, b.cluster, -1)::INT AS cluster,
       c.neighbours::BIGINT AS neighbours, c.neighbours >= 5 AS is_core
FROM pts p
JOIN counts c ON c.id = p.id
LEFT JOIN core_label cl ON cl.id = p.id
LEFT JOIN border b ON b.id = p.id
