-- uses: contracts, agents
SELECT c.tournament, c.world, c.signed_step AS step,
       CAST(CASE c.seller WHEN 'SELLER' THEN -1 WHEN 'BUYER' THEN t.top + 1 ELSE s.level END AS INTEGER) AS seller_level,
       CAST(CASE c.buyer WHEN 'SELLER' THEN -1 WHEN 'BUYER' THEN t.top + 1 ELSE b.level END AS INTEGER) AS buyer_level,
       count(*) AS n, CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS quantity,
       coalesce(sum(c.quantity * c.unit_price), 0.0) AS total_price
FROM contracts c
LEFT JOIN (SELECT tournament, world, name, input_product - (SELECT min(input_product) FROM agents) AS level FROM agents) s
  ON s.tournament = c.tournament AND s.world = c.world AND s.name = c.seller
LEFT JOIN (SELECT tournament, world, name, input_product - (SELECT min(input_product) FROM agents) AS level FROM agents) b
  ON b.tournament = c.tournament AND b.world = c.world AND b.name = c.buyer
LEFT JOIN (SELECT tournament, world, max(input_product) - (SELECT min(input_product) FROM agents) AS top FROM agents GROUP BY 1, 2) t
  ON t.tournament = c.tournament AND t.world = c.world
WHERE c.signed_step IS NOT NULL
GROUP BY ALL
