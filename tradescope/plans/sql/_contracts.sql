-- uses: worlds
SELECT tournament, world, id, seller, buyer,
       CASE WHEN strpos(seller_type, '.') > 0
            THEN string_split(seller_type, '.')[1] || '.' || string_split(seller_type, '.')[-1] ELSE seller_type END
         AS seller_type,
       CASE WHEN strpos(buyer_type, '.') > 0
            THEN string_split(buyer_type, '.')[1] || '.' || string_split(buyer_type, '.')[-1] ELSE buyer_type END
         AS buyer_type,
       TRY_CAST(substr(product_name, 2) AS INTEGER) AS product,
       CAST(quantity AS BIGINT) AS quantity, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(n_neg_steps AS INTEGER) AS n_neg_steps,
       CASE WHEN n_neg_steps IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE n_neg_steps / n_steps END
         AS n_neg_relative_times,
       negotiation_id AS negotiation, breaches,
       d AS delivery_step, s AS signed_step, nu AS nullified_step, co AS concluded_step,
       ex AS executed_step, er AS erred_step, dr AS dropped_step, br AS breached_step,
       CASE WHEN d IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE d / n_steps END AS delivery_relative_time,
       CASE WHEN s IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE s / n_steps END AS signed_relative_time,
       CASE WHEN nu IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE nu / n_steps END AS nullified_relative_time,
       CASE WHEN co IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE co / n_steps END AS concluded_relative_time,
       CASE WHEN ex IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE ex / n_steps END AS executed_relative_time,
       CASE WHEN er IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE er / n_steps END AS erred_relative_time,
       CASE WHEN dr IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE dr / n_steps END AS dropped_relative_time,
       CASE WHEN br IS NULL THEN NULL WHEN n_steps = 0 THEN 0.0 ELSE br / n_steps END AS breached_relative_time,
       n_steps
FROM (
  SELECT w.tournament, w.world, w.n_steps, c.*,
         CASE WHEN c.delivery_time >= 0 THEN c.delivery_time END AS d,
         CASE WHEN c.signed_at >= 0 THEN c.signed_at END AS s,
         CASE WHEN c.nullified_at >= 0 THEN c.nullified_at END AS nu,
         CASE WHEN c.concluded_at >= 0 THEN c.concluded_at END AS co,
         CASE WHEN c.executed_at >= 0 THEN c.executed_at END AS ex,
         CASE WHEN c.erred_at >= 0 THEN c.erred_at END AS er,
         CASE WHEN c.dropped_at >= 0 THEN c.dropped_at END AS dr,
         CASE WHEN c.signed_at >= 0 AND c.breaches IS NOT NULL AND trim(c.breaches) NOT IN ('', '[]')
              AND c.delivery_time >= 0 THEN c.delivery_time END AS br
  FROM (SELECT DISTINCT * FROM contract_log) c
  JOIN worlds w ON c.file_path = w.contracts_file
)
