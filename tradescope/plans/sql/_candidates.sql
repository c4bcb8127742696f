-- uses: runs, assigned, docs
SELECT c.path, c.tournament_path, d.info_fixed, d.agents_fixed, d.lists_contracts, d.lists_full_info,
       CASE WHEN NOT coalesce(d.has_stats, false) THEN 'no_stats'
            WHEN d.info_body IS NULL THEN 'no_info'
            WHEN NOT coalesce(try(json_valid(d.info_fixed) AND json_type(d.info_fixed) = 'OBJECT'
                                  AND json_type(d.info_fixed, '$.n_steps') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                                  AND CAST(json_extract(d.info_fixed, '$.n_steps') AS DOUBLE)
                                      = floor(CAST(json_extract(d.info_fixed, '$.n_steps') AS DOUBLE))), false)
              THEN 'bad_info'
            WHEN d.agents_body IS NULL THEN 'no_agents'
            WHEN NOT coalesce(try(json_valid(d.agents_fixed) AND json_type(d.agents_fixed) = 'OBJECT'), false)
              THEN 'bad_agents'
       END AS reason
FROM (SELECT path, tournament_path FROM runs WHERE kind = 'world'
      UNION ALL
      SELECT DISTINCT path, tournament_folder FROM assigned
      WHERE path NOT IN (SELECT path FROM runs WHERE kind = 'world')) c
LEFT JOIN docs d ON d.folder = c.path
