-- uses: stat_lines, stat_header, roster
SELECT l.tournament, l.world, l.step, l.relative_time, m.metric,
       CASE WHEN trim(l.cells[m.pos]) = '' OR lower(trim(l.cells[m.pos])) = 'nan' THEN NULL
            WHEN trim(l.cells[m.pos]) = 'True' THEN 1.0 WHEN trim(l.cells[m.pos]) = 'False' THEN 0.0
            ELSE TRY_CAST(trim(l.cells[m.pos]) AS DOUBLE) END AS value
FROM stat_lines l
JOIN (SELECT h.path, h.n AS metric, h.pos
      FROM (SELECT path, unnest(names) AS n, generate_subscripts(names, 1) AS pos FROM stat_header) h
      WHERE h.pos > 1
        AND NOT regexp_matches(h.n, '^(trading_price|sold_quantity|unit_price)_[0-9]+$')
        AND h.n NOT IN (SELECT m || '_' || r.name FROM roster r,
                          (VALUES ('balance'), ('productivity'), ('bankrupt'), ('score'), ('assets'),
                                  ('spot_market_loss'), ('spot_market_quantity')) t(m)
                        WHERE r.path = h.path
                        UNION ALL
                        SELECT 'inventory_' || r.name || '_' || s FROM roster r, (VALUES ('input'), ('output')) u(s)
                        WHERE r.path = h.path)) m
  ON m.path = l.path
