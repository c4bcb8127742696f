-- uses: negotiations
SELECT o.outcome, CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS bin_lo, b.lo + g.bin * b.w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT min(rounds) AS lo, max(rounds) AS hi, (max(rounds) - min(rounds)) / 20.0 AS w
      FROM negotiations WHERE rounds IS NOT NULL HAVING count(*) > 0) b
CROSS JOIN range(1, 21) g(bin)
CROSS JOIN (SELECT DISTINCT CASE WHEN coalesce(broken, false) THEN 'broken' WHEN coalesce(timedout, false) THEN 'timedout'
                                 ELSE 'agreed' END AS outcome
            FROM negotiations WHERE rounds IS NOT NULL) o
LEFT JOIN (SELECT CASE WHEN coalesce(broken, false) THEN 'broken' WHEN coalesce(timedout, false) THEN 'timedout'
                       ELSE 'agreed' END AS outcome,
                  CASE WHEN b2.w = 0 THEN 1 ELSE least(CAST(floor((rounds - b2.lo) / b2.w) AS BIGINT) + 1, 20) END AS bin,
                  count(*) AS n
           FROM negotiations,
                (SELECT min(rounds) AS lo, (max(rounds) - min(rounds)) / 20.0 AS w FROM negotiations) b2
           WHERE rounds IS NOT NULL GROUP BY 1, 2) c ON c.bin = g.bin AND c.outcome = o.outcome
