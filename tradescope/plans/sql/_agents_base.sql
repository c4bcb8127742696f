-- uses: roster
SELECT tournament, world, path, name, type, agent_ord, full_type,
       CAST(coalesce(TRY_CAST(json_extract(info_fixed, '$.agent_profiles."' || name || '".input_product') AS DOUBLE),
                     entry_input) AS INTEGER) AS input_product,
       list_min(list_transform(
           regexp_extract_all(CAST(json_extract(info_fixed, '$.agent_profiles."' || name || '".costs') AS VARCHAR),
                              '-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?'),
           lambda x: CAST(x AS DOUBLE))) AS cost,
       TRY_CAST(json_extract(info_fixed, '$.agent_initial_balances."' || name || '"') AS DOUBLE) AS initial_balance,
       CASE WHEN coalesce(json_type(info_fixed, '$.is_default'), 'NULL') <> 'ARRAY' THEN false
            ELSE coalesce(
              CAST(json_extract(info_fixed, '$.is_default[' || CAST(list_position(
                  CASE WHEN json_type(info_fixed, '$.agent_initial_balances') = 'OBJECT'
                       THEN json_keys(info_fixed, '$.agent_initial_balances')
                       ELSE json_keys(info_fixed, '$.agent_profiles') END, name) - 1 AS VARCHAR) || ']') AS BOOLEAN),
              true) END AS is_default,
       coalesce(starts_with(full_type, 'factorysim.'), false) AS is_builtin
FROM roster
WHERE name NOT IN ('SELLER', 'BUYER')
