-- uses: breaches
SELECT perpetrator_type, type, count(*) AS n, avg(level) AS mean_level,
       count(*) FILTER (WHERE resolved) AS n_resolved, count(*) FILTER (WHERE resolved IS NULL) AS n_unknown
FROM breaches GROUP BY 1, 2
