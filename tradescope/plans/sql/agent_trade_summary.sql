-- uses: agents, contracts, breaches
SELECT a.tournament, a.world, a.name, a.type, a.final_score,
       (SELECT count(*) FROM contracts c WHERE c.tournament = a.tournament AND c.world = a.world AND c.seller = a.name) AS n_sold,
       (SELECT count(*) FROM contracts c WHERE c.tournament = a.tournament AND c.world = a.world AND c.buyer = a.name) AS n_bought,
       coalesce((SELECT sum(quantity * unit_price) FROM contracts c WHERE c.tournament = a.tournament AND c.world = a.world
                   AND c.seller = a.name AND c.signed_step IS NOT NULL), 0.0) AS signed_sold_value,
       coalesce((SELECT sum(quantity * unit_price) FROM contracts c WHERE c.tournament = a.tournament AND c.world = a.world
                   AND c.buyer = a.name AND c.signed_step IS NOT NULL), 0.0) AS signed_bought_value,
       (SELECT count(*) FROM breaches b WHERE b.tournament = a.tournament AND b.world = a.world AND b.perpetrator = a.name) AS n_breaches
FROM agents a
