-- uses: contracts
SELECT tournament, world, id, seller, buyer, n_neg_steps FROM contracts
WHERE NOT (seller = 'SELLER' OR buyer = 'BUYER')
