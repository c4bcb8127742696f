-- uses: agents
SELECT tournament, world, name, type, level, slot, final_score, cost, weight FROM (
  SELECT tournament, world, name, type, CAST(level AS INTEGER) AS level,
         CAST(CASE WHEN level IS NOT NULL THEN row_number() OVER (PARTITION BY tournament, world, level ORDER BY agent_ord, name) - 1 END AS INTEGER) AS slot,
         final_score, cost, final_score * cost AS weight
  FROM (SELECT *, input_product - (SELECT min(input_product) FROM agents) AS level FROM agents))
UNION ALL
SELECT w.tournament, w.world, 'SELLER', 'System', -1, CAST(floor(coalesce(e.first_size, 0) / 2) AS INTEGER), NULL, NULL, NULL
FROM (SELECT DISTINCT tournament, world FROM agents) w
LEFT JOIN (SELECT tournament, world, arg_min(sz, lv) AS first_size, arg_max(sz, lv) AS last_size, max(lv) AS top
           FROM (SELECT tournament, world, input_product - (SELECT min(input_product) FROM agents) AS lv, count(*) AS sz
                 FROM agents WHERE input_product IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2) e
  ON e.tournament = w.tournament AND e.world = w.world
UNION ALL
SELECT w.tournament, w.world, 'BUYER', 'System', CAST(coalesce(e.top, -1) + 1 AS INTEGER),
       CAST(floor(coalesce(e.last_size, 0) / 2) AS INTEGER), NULL, NULL, NULL
FROM (SELECT DISTINCT tournament, world FROM agents) w
LEFT JOIN (SELECT tournament, world, arg_min(sz, lv) AS first_size, arg_max(sz, lv) AS last_size, max(lv) AS top
           FROM (SELECT tournament, world, input_product - (SELECT min(input_product) FROM agents) AS lv, count(*) AS sz
                 FROM agents WHERE input_product IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2) e
  ON e.tournament = w.tournament AND e.world = w.world
