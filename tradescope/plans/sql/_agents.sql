-- uses: agents_base, agent_stats, worlds
SELECT a.tournament, a.world, a.name, a.type, a.agent_ord, a.input_product, a.cost, a.initial_balance,
       a.is_default, a.is_builtin, s.final_score, w.config, w."group", a.path
FROM agents_base a
JOIN worlds w ON w.path = a.path
LEFT JOIN (SELECT path, name, arg_max_null(score, step) AS final_score FROM agent_stats GROUP BY path, name) s
  ON s.path = a.path AND s.name = a.name
