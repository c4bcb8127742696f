-- uses: contracts
SELECT tournament, world, seller, buyer, id,
       CAST(row_number() OVER (PARTITION BY tournament, world, seller, buyer
                               ORDER BY signed_step ASC NULLS LAST, delivery_step ASC NULLS LAST, id) AS INTEGER) AS position,
       signed_step, delivery_step, quantity, unit_price
FROM contracts
