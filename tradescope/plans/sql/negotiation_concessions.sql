-- uses: offers, negotiations
SELECT tournament, world, negotiation, sender, n_offers, first_price, last_price,
       CASE WHEN is_buyer THEN last_price - first_price ELSE first_price - last_price END AS concession
FROM (SELECT o.tournament, o.world, o.negotiation, o.sender, any_value(o.sender = n.buyer) AS is_buyer,
             count(o.unit_price) AS n_offers,
             arg_min(o.unit_price, o.round) FILTER (WHERE o.unit_price IS NOT NULL) AS first_price,
             arg_max(o.unit_price, o.round) FILTER (WHERE o.unit_price IS NOT NULL) AS last_price
      FROM offers o JOIN negotiations n ON n.tournament = o.tournament AND n.world = o.world AND n.id = o.negotiation
      GROUP BY 1, 2, 3, 4)
