-- uses: contracts, offers
SELECT c.tournament, c.world, c.id AS contract, c.negotiation, o.sender, o.round, o."index", o.quantity,
       o.delivery_step, o.unit_price
FROM contracts c
LEFT JOIN offers o ON o.tournament = c.tournament AND o.world = c.world AND o.negotiation = c.negotiation
