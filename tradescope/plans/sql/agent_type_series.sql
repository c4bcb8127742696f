-- uses: agent_stats, selected
SELECT type, relative_time, metric, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN avg(value) - 1.95 * stddev_samp(value) / sqrt(count(value)) END AS ci_lo,
       CASE WHEN count(value) >= 2 THEN avg(value) + 1.95 * stddev_samp(value) / sqrt(count(value)) END AS ci_hi
FROM (UNPIVOT (SELECT s.type, s.relative_time, s.balance, s.productivity,
                      CASE WHEN coalesce(s.bankrupt, false) THEN 1.0 ELSE 0.0 END AS bankrupt,
                      s.score, s.assets, s.spot_market_loss, s.spot_market_quantity, s.inventory_input, s.inventory_output
               FROM agent_stats s
               WHERE EXISTS (SELECT 1 FROM selected a WHERE a.tournament = s.tournament AND a.world = s.world AND a.name = s.name))
      ON balance, productivity, bankrupt, score, assets, spot_market_loss, spot_market_quantity, inventory_input, inventory_output
      INTO NAME metric VALUE value)
GROUP BY type, relative_time, metric
HAVING count(value) > 0
