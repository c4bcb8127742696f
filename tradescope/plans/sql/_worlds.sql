-- uses: candidates, assigned, groups
SELECT CASE WHEN c.tournament_path IS NOT NULL THEN regexp_extract(c.tournament_path, '([^/]*)$', 1) ELSE 'none' END
         AS tournament,
       regexp_extract(c.path, '([^/]*)$', 1) AS world,
       c.path,
       CASE WHEN c.tournament_path IS NOT NULL THEN a.config ELSE 'none' END AS config,
       coalesce(g.group_id, 'none') AS "group",
       CAST(json_extract(c.info_fixed, '$.n_steps') AS DOUBLE)::INTEGER AS n_steps,
       CASE WHEN c.tournament_path IS NOT NULL THEN a.n_agents
            ELSE CAST(len(list_filter(json_keys(c.agents_fixed), lambda k: k NOT IN ('SELLER', 'BUYER'))) AS INTEGER)
       END AS n_agents,
       c.info_fixed, c.agents_fixed,
       CASE WHEN c.lists_contracts THEN c.path || '/contracts.csv'
            WHEN c.lists_full_info THEN c.path || '/contracts_full_info.csv' END AS contracts_file
FROM candidates c
LEFT JOIN (SELECT path, arg_min(config, batch * 1000000 + entry) AS config,
                  arg_min(n_agents, batch * 1000000 + entry) AS n_agents
           FROM assigned GROUP BY path) a ON a.path = c.path
LEFT JOIN (SELECT tournament, config_id, arg_min(group_id, gpos * 1000000 + cpos) AS group_id
           FROM groups GROUP BY tournament, config_id) g
  ON g.tournament = CASE WHEN c.tournament_path IS NOT NULL THEN regexp_extract(c.tournament_path, '([^/]*)$', 1) ELSE 'none' END
 AND g.config_id = a.config
WHERE c.reason IS NULL AND c.path IN (SELECT path FROM runs WHERE kind = 'world')
