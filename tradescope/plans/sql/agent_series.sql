-- uses: agent_stats, selected
SELECT name, relative_time, metric, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN avg(value) - 1.95 * stddev_samp(value) / sqrt(count(value)) END AS ci_lo,
       CASE WHEN count(value) >= 2 THEN avg(value) + 1.95 * stddev_samp(value) / sqrt(count(value)) END AS ci_hi
FROM (UNPIVOT (SELECT s.name, s.relative_time, s.balance, s.score FROM agent_stats s
               WHERE EXISTS (SELECT 1 FROM selected a WHERE a.tournament = s.tournament AND a.world = s.world AND a.name = s.name))
      ON balance, score INTO NAME metric VALUE value)
GROUP BY name, relative_time, metric
HAVING count(value) > 0
