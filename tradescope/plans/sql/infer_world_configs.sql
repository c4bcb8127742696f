-- uses: worlds
SELECT tournament, CASE WHEN strpos(world, '_') > 0 THEN split_part(world, '_', 1) ELSE world END AS config,
       count(*) AS n_worlds
FROM worlds GROUP BY 1, 2
