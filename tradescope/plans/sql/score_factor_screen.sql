-- uses: agents
SELECT factor, facet, type, value_text, value_number, count(*) AS agents, count(final_score) AS n, avg(final_score) AS mean,
       stddev_samp(final_score) AS std, min(final_score) AS min, CAST(quantile_cont(final_score, 0.25) AS DOUBLE) AS q25,
       CAST(quantile_cont(final_score, 0.5) AS DOUBLE) AS median, CAST(quantile_cont(final_score, 0.75) AS DOUBLE) AS q75,
       max(final_score) AS max
FROM (SELECT f.*, CAST(a.input_product AS VARCHAR) AS facet, a.type, a.final_score
      FROM agents a,
      LATERAL (VALUES ('tournament', a.tournament, NULL), ('world', a.world, NULL), ('config', string_split(a.world, '_')[1], NULL),
                      ('group', a."group", NULL), ('cost', NULL, CAST(a.cost AS DOUBLE)),
                      ('initial_balance', NULL, CAST(a.initial_balance AS DOUBLE)),
                      ('is_builtin', NULL, CAST(a.is_builtin AS DOUBLE))) f(factor, value_text, value_number)
      WHERE NOT coalesce(a.is_default, false))
WHERE facet IS NOT NULL AND type IS NOT NULL AND (value_text IS NOT NULL OR value_number IS NOT NULL)
GROUP BY factor, facet, type, value_text, value_number
