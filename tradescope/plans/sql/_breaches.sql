-- uses: worlds
SELECT w.tournament, w.world, b.id, b.contract_id AS contract, b.type, b.perpetrator,
       CASE WHEN strpos(b.perpetrator_type, '.') > 0
            THEN string_split(b.perpetrator_type, '.')[1] || '.' || string_split(b.perpetrator_type, '.')[-1]
            ELSE b.perpetrator_type END AS perpetrator_type,
       regexp_extract_all(b.victims, '''([^'']*)''', 1) AS victims,
       regexp_extract_all(b.victims, '''([^'']*)''', 1)[1] AS victim,
       CASE WHEN b.step >= 0 THEN CAST(b.step AS INTEGER) END AS step,
       CASE WHEN b.step IS NULL OR b.step < 0 THEN NULL WHEN w.n_steps = 0 THEN 0.0 ELSE b.step / w.n_steps END
         AS relative_time,
       CAST(b.level AS DOUBLE) AS level, b.resolved
FROM (SELECT DISTINCT * FROM breach_log) b
JOIN worlds w ON b.file_path = w.path || '/breaches.csv'
