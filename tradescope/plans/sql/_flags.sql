-- uses: files
SELECT folder,
       bool_or(file_name = 'scores.csv' AND length > 0) AS has_scores,
       bool_or(file_name = 'assigned_configs.json' AND length > 0) AS has_assigned,
       bool_or(file_name = 'stats.csv' AND length > 0) AS has_stats,
       bool_or(file_name = 'contracts.csv') AS lists_contracts,
       bool_or(file_name = 'contracts_full_info.csv') AS lists_full_info
FROM files
GROUP BY folder
