-- uses: contracts, worlds
SELECT c.id, c.seller, c.buyer, c.quantity * c.unit_price AS total_price, c.unit_price, c.quantity, c.delivery_step,
       c.seller_type, c.buyer_type, c.breached_relative_time, c.breached_step, c.breaches, c.concluded_relative_time,
       c.concluded_step, c.delivery_relative_time, c.dropped_relative_time, c.dropped_step, c.erred_relative_time,
       c.erred_step, c.executed_relative_time, c.executed_step, c.n_neg_relative_times, c.n_neg_steps, c.negotiation,
       c.nullified_relative_time, c.nullified_step, c.product, c.signed_relative_time, c.signed_step,
       c.world, w.config, w."group", c.tournament
FROM contracts c LEFT JOIN worlds w ON w.tournament = c.tournament AND w.world = c.world
