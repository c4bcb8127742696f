-- uses: agents
SELECT q.type, q.n, q.q1, q.median, q.q3,
       min(a.final_score) FILTER (WHERE a.final_score >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
       max(a.final_score) FILTER (WHERE a.final_score <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi,
       count(*) FILTER (WHERE a.final_score < q.q1 - 1.5 * (q.q3 - q.q1) OR a.final_score > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM (SELECT type, count(*) AS n, CAST(quantile_cont(final_score, 0.25) AS DOUBLE) AS q1,
             CAST(quantile_cont(final_score, 0.5) AS DOUBLE) AS median, CAST(quantile_cont(final_score, 0.75) AS DOUBLE) AS q3
      FROM agents WHERE type IS NOT NULL AND final_score IS NOT NULL GROUP BY 1) q
JOIN agents a ON a.type = q.type AND a.final_score IS NOT NULL
GROUP BY q.type, q.n, q.q1, q.median, q.q3
