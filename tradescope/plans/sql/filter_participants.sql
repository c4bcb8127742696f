-- uses: contracts, selected
SELECT c.tournament, c.world, c.id, c.seller, c.buyer FROM contracts c
WHERE EXISTS (SELECT 1 FROM selected s WHERE s.tournament = c.tournament AND s.world = c.world
                AND (s.name = c.seller OR s.name = c.buyer))
