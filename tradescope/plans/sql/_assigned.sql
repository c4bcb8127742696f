-- uses: tfolders
SELECT tournament, tournament_folder, batch, entry,
       json_extract_string(e, '$.world_params.name') AS world,
       json_extract_string(e, '$.__dir_name') AS dir_name,
       replace(json_extract_string(e, '$.__dir_name'), '/mnt/archive/simlogs', '/srv/simlogs') AS path,
       json_extract_string(e, '$.config_id') AS config,
       CAST(json_array_length(json_extract(e, '$.is_default')) AS INTEGER) AS n_agents
FROM (
  SELECT tournament, tournament_folder, batch, unnest(entries) AS e, generate_subscripts(entries, 1) - 1 AS entry
  FROM (
    SELECT t.tournament, t.folder AS tournament_folder,
           unnest(json_transform(d.body, '[["JSON"]]')) AS entries,
           generate_subscripts(json_transform(d.body, '[["JSON"]]'), 1) - 1 AS batch
    FROM json_docs d JOIN tfolders t ON d.file_path = t.folder || '/assigned_configs.json'
  )
)
