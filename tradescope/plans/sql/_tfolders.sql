-- uses: runs
SELECT path AS folder, regexp_extract(path, '([^/]*)$', 1) AS tournament FROM runs WHERE kind = 'tournament'
