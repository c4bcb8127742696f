-- uses: negotiations
SELECT tournament, world, seller, buyer, id,
       CAST(row_number() OVER (PARTITION BY tournament, world, seller, buyer
                               ORDER BY step ASC NULLS LAST, delivery_step ASC NULLS LAST, id) AS INTEGER) AS position,
       step, delivery_step, quantity, unit_price, rounds, timedout, broken
FROM negotiations
