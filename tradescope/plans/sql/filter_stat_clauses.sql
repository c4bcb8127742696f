-- uses: agent_stats
SELECT tournament, world, name, step, type, bankrupt, balance FROM agent_stats
WHERE (type IN ('factorysim.CautiousTrader') AND step BETWEEN 0 AND 9) OR bankrupt IN (true)
