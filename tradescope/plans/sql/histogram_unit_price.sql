-- uses: contracts
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS bin_lo, b.lo + g.bin * b.w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT min(unit_price) AS lo, max(unit_price) AS hi, (max(unit_price) - min(unit_price)) / 20.0 AS w
      FROM contracts WHERE unit_price IS NOT NULL HAVING count(*) > 0) b
CROSS JOIN range(1, 21) g(bin)
LEFT JOIN (SELECT CASE WHEN b2.w = 0 THEN 1 ELSE least(CAST(floor((unit_price - b2.lo) / b2.w) AS BIGINT) + 1, 20) END AS bin,
                  count(*) AS n
           FROM contracts,
                (SELECT min(unit_price) AS lo, (max(unit_price) - min(unit_price)) / 20.0 AS w FROM contracts) b2
           WHERE unit_price IS NOT NULL GROUP BY 1) c ON c.bin = g.bin
