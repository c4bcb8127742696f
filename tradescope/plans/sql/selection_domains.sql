-- uses: worlds, agents, contracts
SELECT 'tournament' AS domain, tournament AS value, count(*) AS n FROM worlds WHERE tournament IS NOT NULL GROUP BY 2
UNION ALL SELECT 'config', config, count(*) FROM worlds WHERE config IS NOT NULL GROUP BY 2
UNION ALL SELECT 'world', world, count(*) FROM worlds WHERE world IS NOT NULL GROUP BY 2
UNION ALL SELECT 'type', type, count(*) FROM agents WHERE type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'agent', name, count(*) FROM agents WHERE name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'product', CAST(product AS VARCHAR), count(*) FROM contracts WHERE product IS NOT NULL GROUP BY 2
UNION ALL SELECT 'max_step', CAST(n_steps AS VARCHAR), count(*) FROM worlds
          WHERE n_steps = (SELECT max(n_steps) FROM worlds) GROUP BY 2
