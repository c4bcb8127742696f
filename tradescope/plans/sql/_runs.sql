-- uses: flags
SELECT k.path, k.kind, CASE WHEN k.kind = 'world' THEN t.path END AS tournament_path
FROM (SELECT folder AS path,
             CASE WHEN has_scores AND has_assigned THEN 'tournament' WHEN has_stats THEN 'world' END AS kind
      FROM flags) k
LEFT JOIN (SELECT folder AS path FROM flags WHERE has_scores AND has_assigned) t
  ON regexp_extract(k.path, '^(.*)/[^/]*$', 1) = t.path
WHERE k.kind IS NOT NULL
