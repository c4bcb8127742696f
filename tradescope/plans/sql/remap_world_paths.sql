-- uses: assigned
SELECT tournament, world, dir_name, path FROM assigned
