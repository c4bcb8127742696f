-- uses: offers, negotiations
SELECT r.tournament, r.world, r.negotiation,
       CAST(row_number() OVER (PARTITION BY r.tournament, r.world, r.negotiation ORDER BY r.round, r.is_agreement, r.sender) AS INTEGER) AS position,
       CAST(r.round AS INTEGER) AS round, r.sender, r.quantity, r.delivery_step, r.unit_price,
       r.quantity * r.unit_price AS total_price, r.is_agreement,
       n.min_quantity, n.max_quantity, n.min_unit_price, n.max_unit_price
FROM (
  SELECT tournament, world, negotiation, round, sender, quantity, delivery_step, unit_price, false AS is_agreement FROM offers
  UNION ALL
  SELECT n.tournament, n.world, n.id, coalesce(m.r, 0), NULL, n.quantity, n.delivery_step, n.unit_price, true
  FROM negotiations n
  LEFT JOIN (SELECT tournament, world, negotiation, max(round) AS r FROM offers GROUP BY 1, 2, 3) m
    ON m.tournament = n.tournament AND m.world = n.world AND m.negotiation = n.id
  WHERE NOT coalesce(n.broken, false) AND NOT coalesce(n.timedout, false)
    AND (n.quantity IS NOT NULL OR n.delivery_step IS NOT NULL OR n.unit_price IS NOT NULL)
) r
JOIN negotiations n ON n.tournament = r.tournament AND n.world = r.world AND n.id = r.negotiation
