-- uses: contract_stats, selected
SELECT cs.* FROM contract_stats cs
WHERE EXISTS (SELECT 1 FROM selected s WHERE s.tournament = cs.tournament AND s.world = cs.world
                AND (s.name = cs.seller OR s.name = cs.buyer))
