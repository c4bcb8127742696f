-- uses: worlds
SELECT tournament, world, path, info_fixed, name, agent_ord,
       json_extract_string(agents_fixed, '$."' || name || '".type') AS full_type,
       CASE WHEN strpos(json_extract_string(agents_fixed, '$."' || name || '".type'), '.') > 0
            THEN string_split(json_extract_string(agents_fixed, '$."' || name || '".type'), '.')[1] || '.'
                 || string_split(json_extract_string(agents_fixed, '$."' || name || '".type'), '.')[-1]
            ELSE json_extract_string(agents_fixed, '$."' || name || '".type') END AS type,
       TRY_CAST(json_extract(agents_fixed, '$."' || name || '".input_product') AS DOUBLE) AS entry_input
FROM (SELECT *, unnest(json_keys(agents_fixed)) AS name,
             CAST(generate_subscripts(json_keys(agents_fixed), 1) - 1 AS INTEGER) AS agent_ord
      FROM worlds)
