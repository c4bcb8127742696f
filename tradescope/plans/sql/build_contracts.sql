-- uses: contracts
SELECT * EXCLUDE (n_steps) FROM contracts
