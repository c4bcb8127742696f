-- uses: candidates, tfolders, assigned
SELECT coalesce(o.tournament, 'none') AS tournament, c.reason, count(DISTINCT c.path) AS n
FROM candidates c
LEFT JOIN (SELECT c.path, t.tournament FROM candidates c JOIN tfolders t ON starts_with(c.path, t.folder || '/')
           AND strpos(substr(c.path, length(t.folder) + 2), '/') = 0
           UNION ALL SELECT path, tournament FROM assigned) o ON o.path IS NOT DISTINCT FROM c.path
WHERE c.reason IS NOT NULL
GROUP BY 1, 2
