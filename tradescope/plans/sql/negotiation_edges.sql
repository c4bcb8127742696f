-- uses: negotiations
SELECT *, CASE WHEN max(total_price) OVER w = min(total_price) OVER w THEN 1.0
               ELSE 1.0 + 6.0 * (total_price - min(total_price) OVER w) / (max(total_price) OVER w - min(total_price) OVER w)
          END AS width
FROM (SELECT tournament, world, seller, buyer, coalesce(sum(quantity * unit_price), 0.0) AS total_price,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, coalesce(avg(unit_price), 0.0) AS unit_price, count(quantity) AS n
      FROM negotiations WHERE step IS NOT NULL
      GROUP BY tournament, world, seller, buyer)
WINDOW w AS (PARTITION BY tournament, world)
