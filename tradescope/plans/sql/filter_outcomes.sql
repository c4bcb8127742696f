-- uses: negotiations
SELECT tournament, world, id, broken, timedout, quantity, unit_price FROM negotiations
WHERE NOT coalesce(broken, false) AND NOT coalesce(timedout, false)
