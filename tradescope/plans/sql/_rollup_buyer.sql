-- uses: contract_stats
SELECT tournament, world, product, buyer AS party, buyer_type AS party_type, step, any_value(relative_time) AS relative_time,
       CAST(sum(delivery_quantity) AS BIGINT) AS delivery_quantity,
       CAST(sum(delivery_count) AS BIGINT) AS delivery_count,
       CASE WHEN sum(delivery_quantity) = 0 THEN 0.0 ELSE sum(delivery_total_price) / sum(delivery_quantity) END AS delivery_unit_price,
       CAST(sum(delivery_total_price) AS DOUBLE) AS delivery_total_price,
       CAST(sum(signed_quantity) AS BIGINT) AS signed_quantity,
       CAST(sum(signed_count) AS BIGINT) AS signed_count,
       CASE WHEN sum(signed_quantity) = 0 THEN 0.0 ELSE sum(signed_total_price) / sum(signed_quantity) END AS signed_unit_price,
       CAST(sum(signed_total_price) AS DOUBLE) AS signed_total_price,
       CAST(sum(nullified_quantity) AS BIGINT) AS nullified_quantity,
       CAST(sum(nullified_count) AS BIGINT) AS nullified_count,
       CASE WHEN sum(nullified_quantity) = 0 THEN 0.0 ELSE sum(nullified_total_price) / sum(nullified_quantity) END AS nullified_unit_price,
       CAST(sum(nullified_total_price) AS DOUBLE) AS nullified_total_price,
       CAST(sum(concluded_quantity) AS BIGINT) AS concluded_quantity,
       CAST(sum(concluded_count) AS BIGINT) AS concluded_count,
       CASE WHEN sum(concluded_quantity) = 0 THEN 0.0 ELSE sum(concluded_total_price) / sum(concluded_quantity) END AS concluded_unit_price,
       CAST(sum(concluded_total_price) AS DOUBLE) AS concluded_total_price,
       CAST(sum(executed_quantity) AS BIGINT) AS executed_quantity,
       CAST(sum(executed_count) AS BIGINT) AS executed_count,
       CASE WHEN sum(executed_quantity) = 0 THEN 0.0 ELSE sum(executed_total_price) / sum(executed_quantity) END AS executed_unit_price,
       CAST(sum(executed_total_price) AS DOUBLE) AS executed_total_price,
       CAST(sum(erred_quantity) AS BIGINT) AS erred_quantity,
       CAST(sum(erred_count) AS BIGINT) AS erred_count,
       CASE WHEN sum(erred_quantity) = 0 THEN 0.0 ELSE sum(erred_total_price) / sum(erred_quantity) END AS erred_unit_price,
       CAST(sum(erred_total_price) AS DOUBLE) AS erred_total_price,
       CAST(sum(dropped_quantity) AS BIGINT) AS dropped_quantity,
       CAST(sum(dropped_count) AS BIGINT) AS dropped_count,
       CASE WHEN sum(dropped_quantity) = 0 THEN 0.0 ELSE sum(dropped_total_price) / sum(dropped_quantity) END AS dropped_unit_price,
       CAST(sum(dropped_total_price) AS DOUBLE) AS dropped_total_price,
       CAST(sum(breached_quantity) AS BIGINT) AS breached_quantity,
       CAST(sum(breached_count) AS BIGINT) AS breached_count,
       CASE WHEN sum(breached_quantity) = 0 THEN 0.0 ELSE sum(breached_total_price) / sum(breached_quantity) END AS breached_unit_price,
       CAST(sum(breached_total_price) AS DOUBLE) AS breached_total_price
FROM contract_stats GROUP BY tournament, world, product, buyer, buyer_type, step
