-- uses: negotiations
SELECT *, CASE WHEN agreed_quantity = 0 THEN 0.0 ELSE agreed_total_price / agreed_quantity END AS agreed_unit_price
FROM (SELECT tournament, world, product, seller, buyer, seller_type, buyer_type, step, any_value(relative_time) AS relative_time,
             count(*) AS n_total, count(*) FILTER (WHERE NOT broken AND NOT timedout) AS n_agreed,
             count(*) FILTER (WHERE broken) AS n_broken, count(*) FILTER (WHERE timedout AND NOT broken) AS n_timedout,
             avg(rounds) AS mean_rounds,
             CAST(coalesce(sum(quantity) FILTER (WHERE NOT broken AND NOT timedout), 0) AS BIGINT) AS agreed_quantity,
             coalesce(sum(quantity * unit_price) FILTER (WHERE NOT broken AND NOT timedout), 0.0) AS agreed_total_price
      FROM negotiations GROUP BY ALL)
