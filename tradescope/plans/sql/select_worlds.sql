-- uses: worlds
SELECT tournament, world, config FROM worlds WHERE ends_with(world, '_0')
