-- uses: agents
SELECT type || '@' || CAST(input_product AS VARCHAR) AS label, sum(final_score) AS score_sum,
       CAST(count(final_score) AS BIGINT) AS n
FROM agents WHERE NOT coalesce(is_default, false) GROUP BY 1
