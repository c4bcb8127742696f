-- uses: selected
SELECT tournament, world, name, type FROM selected
