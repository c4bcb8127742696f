-- uses: worlds
SELECT tournament, world, id, buyer, seller, caller,
       CASE WHEN strpos(bt, '.') > 0 THEN string_split(bt, '.')[1] || '.' || string_split(bt, '.')[-1] ELSE bt END AS buyer_type,
       CASE WHEN strpos(st, '.') > 0 THEN string_split(st, '.')[1] || '.' || string_split(st, '.')[-1] ELSE st END AS seller_type,
       CAST(product AS INTEGER) AS product, CAST(raw_step - 1 AS INTEGER) AS rounds,
       step,
       CASE WHEN step IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE step / n_steps END AS relative_time,
       timedout, broken,
       CAST(CASE WHEN aq >= 0 THEN aq END AS BIGINT) AS quantity,
       CAST(CASE WHEN a_t >= 0 THEN a_t END AS INTEGER) AS delivery_step,
       CASE WHEN ap >= 0 THEN ap END AS unit_price,
       CASE WHEN a_t IS NULL OR a_t < 0 THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE CAST(a_t AS INTEGER) / n_steps END
         AS delivery_relative_time,
       CAST(TRY_CAST(regexp_extract(iss[1], '\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)', 1) AS DOUBLE) AS BIGINT) AS min_quantity,
       CAST(TRY_CAST(regexp_extract(iss[1], '\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)', 2) AS DOUBLE) AS BIGINT) AS max_quantity,
       CAST(TRY_CAST(regexp_extract(iss[2], '\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)', 1) AS DOUBLE) AS INTEGER) AS min_delivery_step,
       CAST(TRY_CAST(regexp_extract(iss[2], '\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)', 2) AS DOUBLE) AS INTEGER) AS max_delivery_step,
       TRY_CAST(regexp_extract(iss[3], '\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)', 1) AS DOUBLE) AS min_unit_price,
       TRY_CAST(regexp_extract(iss[3], '\(\s*([^,()]+?)\s*,\s*([^,()]+?)\s*\)', 2) AS DOUBLE) AS max_unit_price,
       offers, n_steps, path
FROM (
  SELECT w.tournament, w.world, w.n_steps, w.path, n.id, n.buyer, n.seller, n.caller, n.product, n.offers,
         n.step AS raw_step, CASE WHEN n.ended_at >= 0 THEN CAST(n.ended_at AS INTEGER) END AS step,
         n.timedout, n.broken,
         json_extract_string(w.agents_fixed, '$."' || n.buyer || '".type') AS bt,
         json_extract_string(w.agents_fixed, '$."' || n.seller || '".type') AS st,
         TRY_CAST(regexp_extract(n.agreement, '^\s*\(\s*([^,]+?)\s*,\s*([^,]+?)\s*,\s*([^,)]+?)\s*\)\s*$', 1) AS DOUBLE) AS aq,
         TRY_CAST(regexp_extract(n.agreement, '^\s*\(\s*([^,]+?)\s*,\s*([^,]+?)\s*,\s*([^,)]+?)\s*\)\s*$', 2) AS DOUBLE) AS a_t,
         TRY_CAST(regexp_extract(n.agreement, '^\s*\(\s*([^,]+?)\s*,\s*([^,]+?)\s*,\s*([^,)]+?)\s*\)\s*$', 3) AS DOUBLE) AS ap,
         list_transform(regexp_extract_all(n.issues, '''([^'']*)''', 1),
                        lambda x: regexp_extract(x, '([^:]*)$', 1)) AS iss
  FROM (SELECT DISTINCT * FROM negotiation_log) n
  JOIN worlds w ON n.file_path = w.path || '/negotiations.csv'
)
