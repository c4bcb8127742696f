-- uses: contracts
SELECT tournament, world, id, signed_step, concluded_step FROM contracts
WHERE (signed_step BETWEEN 10 AND 30 AND signed_relative_time BETWEEN 0.0 AND 0.5)
   OR (concluded_step BETWEEN 10 AND 30 AND concluded_relative_time BETWEEN 0.0 AND 0.5)
