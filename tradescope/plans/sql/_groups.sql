-- uses: tfolders
SELECT tournament, gpos, cpos, config_id,
       string_agg(config_id, ':' ORDER BY cpos) OVER (PARTITION BY tournament, gpos) AS group_id
FROM (
  SELECT tournament, gpos, json_extract_string(c, '$.config_id') AS config_id, cpos
  FROM (
    SELECT tournament, gpos, unnest(members) AS c, generate_subscripts(members, 1) AS cpos
    FROM (
      SELECT t.tournament, unnest(try(json_transform(d.body, '[["JSON"]]'))) AS members,
             generate_subscripts(try(json_transform(d.body, '[["JSON"]]')), 1) AS gpos
      FROM json_docs d JOIN tfolders t ON d.file_path = t.folder || '/base_configs.json'
    )
  )
)
