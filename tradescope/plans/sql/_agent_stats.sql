-- uses: agents_base, stat_lines, stat_header
SELECT l.tournament, l.world, a.name, a.type, l.step, l.relative_time,
       CASE WHEN trim(c.balance) = '' OR lower(trim(c.balance)) = 'nan' THEN NULL
            WHEN trim(c.balance) = 'True' THEN 1.0 WHEN trim(c.balance) = 'False' THEN 0.0
            ELSE TRY_CAST(trim(c.balance) AS DOUBLE) END AS balance,
       CASE WHEN trim(c.productivity) = '' OR lower(trim(c.productivity)) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(c.productivity) AS DOUBLE) END AS productivity,
       CASE WHEN trim(c.bankrupt) = 'True' THEN true WHEN trim(c.bankrupt) = 'False' THEN false END AS bankrupt,
       CASE WHEN trim(c.score) = '' OR lower(trim(c.score)) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(c.score) AS DOUBLE) END AS score,
       CASE WHEN trim(c.assets) = '' OR lower(trim(c.assets)) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(c.assets) AS DOUBLE) END AS assets,
       CASE WHEN trim(c.sml) = '' OR lower(trim(c.sml)) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(c.sml) AS DOUBLE) END AS spot_market_loss,
       CASE WHEN trim(c.smq) = '' OR lower(trim(c.smq)) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(c.smq) AS DOUBLE) END AS spot_market_quantity,
       CASE WHEN trim(c.inv_in) = '' OR lower(trim(c.inv_in)) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(c.inv_in) AS DOUBLE) END AS inventory_input,
       CASE WHEN trim(c.inv_out) = '' OR lower(trim(c.inv_out)) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(c.inv_out) AS DOUBLE) END AS inventory_output,
       a.path, a.agent_ord
FROM agents_base a
JOIN stat_lines l ON l.path = a.path
JOIN stat_header h ON h.path = a.path,
LATERAL (SELECT
   l.cells[list_position(h.names, 'balance_' || a.name)] AS balance,
   l.cells[list_position(h.names, 'productivity_' || a.name)] AS productivity,
   l.cells[list_position(h.names, 'bankrupt_' || a.name)] AS bankrupt,
   l.cells[list_position(h.names, 'score_' || a.name)] AS score,
   l.cells[list_position(h.names, 'assets_' || a.name)] AS assets,
   l.cells[list_position(h.names, 'spot_market_loss_' || a.name)] AS sml,
   l.cells[list_position(h.names, 'spot_market_quantity_' || a.name)] AS smq,
   l.cells[list_position(h.names, 'inventory_' || a.name || '_input')] AS inv_in,
   l.cells[list_position(h.names, 'inventory_' || a.name || '_output')] AS inv_out) c
