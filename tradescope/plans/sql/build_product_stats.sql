-- uses: stat_lines, stat_header
SELECT l.tournament, l.world, p.product, l.step, l.relative_time,
       CASE WHEN trim(l.cells[p.tp]) = '' OR lower(trim(l.cells[p.tp])) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(l.cells[p.tp]) AS DOUBLE) END AS trading_price,
       CASE WHEN trim(l.cells[p.sq]) = '' OR lower(trim(l.cells[p.sq])) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(l.cells[p.sq]) AS DOUBLE) END AS sold_quantity,
       CASE WHEN trim(l.cells[p.up]) = '' OR lower(trim(l.cells[p.up])) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(l.cells[p.up]) AS DOUBLE) END AS unit_price
FROM stat_lines l
JOIN (SELECT path, product,
             list_position(names, 'trading_price_' || raw) AS tp,
             list_position(names, 'sold_quantity_' || raw) AS sq,
             list_position(names, 'unit_price_' || raw) AS up
      FROM (SELECT DISTINCT h.path, h.names,
                   regexp_extract(n, '^(trading_price|sold_quantity|unit_price)_([0-9]+)$', 2) AS raw,
                   CAST(regexp_extract(n, '^(trading_price|sold_quantity|unit_price)_([0-9]+)$', 2) AS INTEGER) AS product
            FROM (SELECT path, names, unnest(names[2:]) AS n FROM stat_header) h
            WHERE regexp_matches(n, '^(trading_price|sold_quantity|unit_price)_([0-9]+)$'))) p
  ON p.path = l.path
