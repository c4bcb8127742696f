-- uses: runs
SELECT path, kind, tournament_path FROM runs
