-- uses: agents, contracts, negotiations, breaches
SELECT k.name AS "check", count(r.failed) AS checked, count(*) FILTER (WHERE r.failed) AS failed,
       count(DISTINCT (r.tournament, r.world)) FILTER (WHERE r.failed) AS worlds
FROM (VALUES ('final_score'), ('contract_party'), ('contract_negotiation'), ('agreed_terms'), ('breach_contract'), ('contract_breach')) k(name)
LEFT JOIN (
  SELECT 'final_score' AS name, tournament, world, final_score IS NULL AS failed FROM agents
  UNION ALL
  SELECT 'contract_party', tournament, world,
         (seller NOT IN ('SELLER', 'BUYER') AND (tournament, world, seller) NOT IN (SELECT (tournament, world, name) FROM agents))
         OR (buyer NOT IN ('SELLER', 'BUYER') AND (tournament, world, buyer) NOT IN (SELECT (tournament, world, name) FROM agents))
  FROM contracts
  UNION ALL
  SELECT 'contract_negotiation', tournament, world,
         NOT EXISTS (SELECT 1 FROM negotiations n WHERE n.tournament = c.tournament AND n.world = c.world AND n.id = c.negotiation)
  FROM contracts c
  WHERE negotiation IS NOT NULL AND EXISTS (SELECT 1 FROM negotiations n WHERE n.tournament = c.tournament AND n.world = c.world)
  UNION ALL
  SELECT 'agreed_terms', c.tournament, c.world,
         c.quantity IS DISTINCT FROM n.quantity OR c.delivery_step IS DISTINCT FROM n.delivery_step
         OR c.unit_price IS DISTINCT FROM n.unit_price
  FROM contracts c JOIN negotiations n ON n.tournament = c.tournament AND n.world = c.world AND n.id = c.negotiation
  UNION ALL
  SELECT 'breach_contract', tournament, world,
         NOT EXISTS (SELECT 1 FROM contracts c WHERE c.tournament = b.tournament AND c.world = b.world AND c.id = b.contract)
  FROM breaches b
  UNION ALL
  SELECT 'contract_breach', tournament, world,
         NOT EXISTS (SELECT 1 FROM breaches b WHERE b.tournament = c.tournament AND b.world = c.world AND b.contract = c.id)
  FROM contracts c
  WHERE breached_step IS NOT NULL AND EXISTS (SELECT 1 FROM breaches b WHERE b.tournament = c.tournament AND b.world = c.world)
) r ON r.name = k.name
GROUP BY k.name
