-- uses: flags
SELECT f.folder, f.has_stats, f.lists_contracts, f.lists_full_info,
       i.body AS info_body, a.body AS agents_body,
       regexp_replace(i.body, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,\]}])', '\1null\3', 'g') AS info_fixed,
       regexp_replace(a.body, '([:\[,]\s*)-?(NaN|Infinity)(\s*[,\]}])', '\1null\3', 'g') AS agents_fixed
FROM flags f
LEFT JOIN json_docs i ON i.file_path = f.folder || '/info.json'
LEFT JOIN json_docs a ON a.file_path = f.folder || '/agents.json'
