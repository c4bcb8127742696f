-- uses: contract_stats
SELECT * FROM contract_stats
