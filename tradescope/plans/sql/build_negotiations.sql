-- uses: negotiations
SELECT * EXCLUDE (offers, n_steps, path) FROM negotiations
