-- uses: agents
SELECT tournament, type, CAST(rank() OVER (PARTITION BY tournament ORDER BY mean_score DESC) AS INTEGER) AS rank,
       n_agents, n_worlds, mean_score, wins
FROM (SELECT tournament, type, count(*) AS n_agents, count(DISTINCT world) AS n_worlds, avg(final_score) AS mean_score,
             count(DISTINCT world) FILTER (WHERE final_score = best) AS wins
      FROM (SELECT *, max(final_score) OVER (PARTITION BY tournament, world) AS best FROM agents
            WHERE NOT coalesce(is_default, false) AND tournament <> 'none' AND type IS NOT NULL AND final_score IS NOT NULL)
      GROUP BY tournament, type)
