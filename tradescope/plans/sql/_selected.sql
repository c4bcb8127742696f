-- uses: agents
SELECT tournament, world, name, type FROM agents WHERE NOT coalesce(is_default, false)
