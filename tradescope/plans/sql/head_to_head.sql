-- uses: agents
SELECT a.label AS agent, b.label AS opponent, sum(a.score * b.cnt) AS score_sum, CAST(sum(b.cnt) AS BIGINT) AS n
FROM (SELECT tournament, world, label, arg_max(final_score, agent_ord) FILTER (WHERE final_score IS NOT NULL) AS score
      FROM (SELECT *, type || '@' || CAST(input_product AS VARCHAR) AS label FROM agents WHERE NOT coalesce(is_default, false))
      WHERE label IS NOT NULL GROUP BY 1, 2, 3) a
JOIN (SELECT tournament, world, label, count(*) AS cnt
      FROM (SELECT *, type || '@' || CAST(input_product AS VARCHAR) AS label FROM agents WHERE NOT coalesce(is_default, false))
      WHERE label IS NOT NULL GROUP BY 1, 2, 3) b
  ON a.tournament = b.tournament AND a.world = b.world AND a.label <> b.label
WHERE a.score IS NOT NULL
GROUP BY 1, 2
