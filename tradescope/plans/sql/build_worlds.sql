-- uses: worlds
SELECT tournament, world, path, config, "group", n_steps, n_agents FROM worlds
