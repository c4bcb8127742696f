-- uses: agents
SELECT type, CAST(input_product AS VARCHAR) AS factor, count(*) AS count, avg(final_score) AS mean,
       stddev_samp(final_score) AS std, min(final_score) AS min,
       CAST(quantile_cont(final_score, 0.25) AS DOUBLE) AS q25, CAST(quantile_cont(final_score, 0.5) AS DOUBLE) AS median,
       CAST(quantile_cont(final_score, 0.75) AS DOUBLE) AS q75, max(final_score) AS max
FROM agents WHERE type IS NOT NULL AND input_product IS NOT NULL AND final_score IS NOT NULL
GROUP BY 1, 2
