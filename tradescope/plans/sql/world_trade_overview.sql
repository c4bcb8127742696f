-- uses: worlds, contracts, negotiations
SELECT w.tournament, w.world, w.config, w.n_steps,
       (SELECT count(*) FROM contracts c WHERE c.tournament = w.tournament AND c.world = w.world) AS n_contracts,
       (SELECT count(*) FROM contracts c WHERE c.tournament = w.tournament AND c.world = w.world AND signed_step IS NOT NULL) AS n_signed,
       (SELECT count(*) FROM contracts c WHERE c.tournament = w.tournament AND c.world = w.world AND executed_step IS NOT NULL) AS n_executed,
       (SELECT count(*) FROM contracts c WHERE c.tournament = w.tournament AND c.world = w.world AND breached_step IS NOT NULL) AS n_breached,
       coalesce((SELECT sum(quantity * unit_price) FROM contracts c WHERE c.tournament = w.tournament AND c.world = w.world
                   AND signed_step IS NOT NULL), 0.0) AS signed_value,
       (SELECT count(*) FROM negotiations n WHERE n.tournament = w.tournament AND n.world = w.world) AS n_negotiations,
       (SELECT avg(CASE WHEN NOT coalesce(broken, false) AND NOT coalesce(timedout, false) THEN 1.0 ELSE 0.0 END)
          FROM negotiations n WHERE n.tournament = w.tournament AND n.world = w.world) AS agreement_rate,
       (SELECT count(*) FROM contracts c WHERE c.tournament = w.tournament AND c.world = w.world
          AND (seller = 'SELLER' OR buyer = 'BUYER')) AS n_exogenous
FROM worlds w
