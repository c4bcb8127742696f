-- uses: runs
SELECT CAST(row_number() OVER (ORDER BY path) AS VARCHAR) AS id, path, regexp_extract(path, '([^/]*)$', 1) AS name
FROM runs WHERE kind = 'tournament'
UNION ALL
SELECT 'none', NULL, 'none' WHERE EXISTS (SELECT 1 FROM runs WHERE kind = 'world' AND tournament_path IS NULL)
