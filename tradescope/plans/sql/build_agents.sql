-- uses: agents
SELECT tournament, world, name, type, agent_ord, input_product, cost, initial_balance, is_default, is_builtin,
       final_score, config, "group"
FROM agents
