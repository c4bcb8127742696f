-- uses: candidates
SELECT path, reason FROM candidates WHERE reason IS NOT NULL
