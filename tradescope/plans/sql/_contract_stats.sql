-- uses: contracts
SELECT tournament, world, product, seller, buyer, seller_type, buyer_type, step,
       CASE WHEN max(n_steps) = 0 THEN 0.0 ELSE step / max(n_steps) END AS relative_time,
       CAST(coalesce(sum(quantity) FILTER (WHERE e = 'delivery'), 0) AS BIGINT) AS delivery_quantity,
       CAST(CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'delivery'), 0) = 0 THEN 0 ELSE count(*) FILTER (WHERE e = 'delivery') END AS BIGINT) AS delivery_count,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'delivery'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'delivery'), 0) / sum(quantity) FILTER (WHERE e = 'delivery') END AS delivery_unit_price,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'delivery'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'delivery'), 0) END AS delivery_total_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE e = 'signed'), 0) AS BIGINT) AS signed_quantity,
       CAST(CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'signed'), 0) = 0 THEN 0 ELSE count(*) FILTER (WHERE e = 'signed') END AS BIGINT) AS signed_count,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'signed'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'signed'), 0) / sum(quantity) FILTER (WHERE e = 'signed') END AS signed_unit_price,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'signed'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'signed'), 0) END AS signed_total_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE e = 'nullified'), 0) AS BIGINT) AS nullified_quantity,
       CAST(CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'nullified'), 0) = 0 THEN 0 ELSE count(*) FILTER (WHERE e = 'nullified') END AS BIGINT) AS nullified_count,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'nullified'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'nullified'), 0) / sum(quantity) FILTER (WHERE e = 'nullified') END AS nullified_unit_price,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'nullified'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'nullified'), 0) END AS nullified_total_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE e = 'concluded'), 0) AS BIGINT) AS concluded_quantity,
       CAST(CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'concluded'), 0) = 0 THEN 0 ELSE count(*) FILTER (WHERE e = 'concluded') END AS BIGINT) AS concluded_count,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'concluded'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'concluded'), 0) / sum(quantity) FILTER (WHERE e = 'concluded') END AS concluded_unit_price,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'concluded'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'concluded'), 0) END AS concluded_total_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE e = 'executed'), 0) AS BIGINT) AS executed_quantity,
       CAST(CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'executed'), 0) = 0 THEN 0 ELSE count(*) FILTER (WHERE e = 'executed') END AS BIGINT) AS executed_count,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'executed'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'executed'), 0) / sum(quantity) FILTER (WHERE e = 'executed') END AS executed_unit_price,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'executed'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'executed'), 0) END AS executed_total_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE e = 'erred'), 0) AS BIGINT) AS erred_quantity,
       CAST(CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'erred'), 0) = 0 THEN 0 ELSE count(*) FILTER (WHERE e = 'erred') END AS BIGINT) AS erred_count,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'erred'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'erred'), 0) / sum(quantity) FILTER (WHERE e = 'erred') END AS erred_unit_price,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'erred'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'erred'), 0) END AS erred_total_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE e = 'dropped'), 0) AS BIGINT) AS dropped_quantity,
       CAST(CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'dropped'), 0) = 0 THEN 0 ELSE count(*) FILTER (WHERE e = 'dropped') END AS BIGINT) AS dropped_count,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'dropped'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'dropped'), 0) / sum(quantity) FILTER (WHERE e = 'dropped') END AS dropped_unit_price,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'dropped'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'dropped'), 0) END AS dropped_total_price,
       CAST(coalesce(sum(quantity) FILTER (WHERE e = 'breached'), 0) AS BIGINT) AS breached_quantity,
       CAST(CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'breached'), 0) = 0 THEN 0 ELSE count(*) FILTER (WHERE e = 'breached') END AS BIGINT) AS breached_count,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'breached'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'breached'), 0) / sum(quantity) FILTER (WHERE e = 'breached') END AS breached_unit_price,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE e = 'breached'), 0) = 0 THEN 0.0 ELSE coalesce(sum(quantity * unit_price) FILTER (WHERE e = 'breached'), 0) END AS breached_total_price
FROM (
  SELECT c.*, ev.e, ev.step
  FROM contracts c,
  LATERAL (VALUES ('delivery', c.delivery_step), ('signed', c.signed_step), ('nullified', c.nullified_step),
                  ('concluded', c.concluded_step), ('executed', c.executed_step), ('erred', c.erred_step),
                  ('dropped', c.dropped_step), ('breached', c.breached_step)) ev(e, step)
  WHERE ev.step IS NOT NULL AND ev.step >= 0 AND ev.step < c.n_steps
    AND c.product IS NOT NULL AND c.seller IS NOT NULL AND c.buyer IS NOT NULL
    AND c.seller_type IS NOT NULL AND c.buyer_type IS NOT NULL
)
GROUP BY tournament, world, product, seller, buyer, seller_type, buyer_type, step
