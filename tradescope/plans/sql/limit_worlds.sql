-- uses: worlds
SELECT tournament, world, CAST(rank AS INTEGER) AS rank FROM (
  SELECT tournament, world, row_number() OVER (ORDER BY world, tournament) AS rank FROM worlds)
WHERE rank BETWEEN 1 AND 10
