-- uses: negotiations
SELECT tournament, world, negotiation, sender,
       CASE WHEN sender = buyer THEN seller ELSE buyer END AS receiver,
       CASE WHEN strpos(sty, '.') > 0 THEN string_split(sty, '.')[1] || '.' || string_split(sty, '.')[-1] ELSE sty END AS sender_type,
       CASE WHEN strpos(rty, '.') > 0 THEN string_split(rty, '.')[1] || '.' || string_split(rty, '.')[-1] ELSE rty END AS receiver_type,
       caller, CAST(round AS INTEGER) AS round, CAST(idx AS INTEGER) AS "index", step, relative_time, product,
       CAST(TRY_CAST(trim(string_split(item, ',')[1]) AS DOUBLE) AS BIGINT) AS quantity,
       CAST(TRY_CAST(trim(string_split(item, ',')[2]) AS DOUBLE) AS INTEGER) AS delivery_step,
       TRY_CAST(trim(string_split(item, ',')[3]) AS DOUBLE) AS unit_price,
       CASE WHEN TRY_CAST(trim(string_split(item, ',')[2]) AS DOUBLE) IS NULL THEN NULL
            WHEN n_steps = 0 THEN 0.0
            ELSE CAST(TRY_CAST(trim(string_split(item, ',')[2]) AS DOUBLE) AS INTEGER) / n_steps END AS delivery_relative_time,
       timedout, broken
FROM (
  SELECT s.*, unnest(s.items) AS item, generate_subscripts(s.items, 1) - 1 AS round,
         s.before + generate_subscripts(s.items, 1) - 1 AS idx,
         json_extract_string(w.agents_fixed, '$."' || s.sender || '".type') AS sty,
         json_extract_string(w.agents_fixed, '$."' || CASE WHEN s.sender = s.buyer THEN s.seller ELSE s.buyer END || '".type') AS rty
  FROM (
    SELECT g.*, coalesce(sum(len(g.items)) OVER (PARTITION BY g.path, g.negotiation ORDER BY g.k
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM (
      SELECT p.*, list_transform(regexp_extract_all(p.body, '\(([^)]*)\)|None', 0),
                                 lambda x: CASE WHEN x = 'None' THEN NULL ELSE substr(x, 2, length(x) - 2) END) AS items
      FROM (
        SELECT tournament, world, path, id AS negotiation, buyer, seller, caller, step, relative_time, product,
               timedout, broken, n_steps,
               unnest(regexp_extract_all(offers, '''([^'']+)''\s*:', 1)) AS sender,
               unnest(regexp_extract_all(offers, '''[^'']+''\s*:\s*\[([^\]]*)\]', 1)) AS body,
               generate_subscripts(regexp_extract_all(offers, '''([^'']+)''\s*:', 1), 1) AS k
        FROM negotiations
      ) p
    ) g
  ) s
  JOIN worlds w ON w.path = s.path
)
