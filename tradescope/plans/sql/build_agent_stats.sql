-- uses: agent_stats, agents
SELECT s.tournament, s.world, s.name, s.type, s.step, s.relative_time, s.balance, s.productivity, s.bankrupt,
       s.score, s.assets, s.spot_market_loss, s.spot_market_quantity, s.inventory_input, s.inventory_output,
       a.final_score
FROM agent_stats s JOIN agents a ON a.path = s.path AND a.name = s.name
