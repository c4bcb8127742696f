-- uses: participant_stats
SELECT agent, relative_time, metric, count(value) AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN avg(value) - 1.95 * stddev_samp(value) / sqrt(count(value)) END AS ci_lo,
       CASE WHEN count(value) >= 2 THEN avg(value) + 1.95 * stddev_samp(value) / sqrt(count(value)) END AS ci_hi
FROM (UNPIVOT (SELECT seller || '->' || buyer AS agent, relative_time, CAST(delivery_quantity AS DOUBLE) AS delivery_quantity, CAST(delivery_count AS DOUBLE) AS delivery_count, CAST(delivery_unit_price AS DOUBLE) AS delivery_unit_price, CAST(delivery_total_price AS DOUBLE) AS delivery_total_price, CAST(signed_quantity AS DOUBLE) AS signed_quantity, CAST(signed_count AS DOUBLE) AS signed_count, CAST(signed_unit_price AS DOUBLE) AS signed_unit_price, CAST(signed_total_price AS DOUBLE) AS signed_total_price, CAST(nullified_quantity AS DOUBLE) AS nullified_quantity, CAST(nullified_count AS DOUBLE) AS nullified_count, CAST(nullified_unit_price AS DOUBLE) AS nullified_unit_price, CAST(nullified_total_price AS DOUBLE) AS nullified_total_price, CAST(concluded_quantity AS DOUBLE) AS concluded_quantity, CAST(concluded_count AS DOUBLE) AS concluded_count, CAST(concluded_unit_price AS DOUBLE) AS concluded_unit_price, CAST(concluded_total_price AS DOUBLE) AS concluded_total_price, CAST(executed_quantity AS DOUBLE) AS executed_quantity, CAST(executed_count AS DOUBLE) AS executed_count, CAST(executed_unit_price AS DOUBLE) AS executed_unit_price, CAST(executed_total_price AS DOUBLE) AS executed_total_price, CAST(erred_quantity AS DOUBLE) AS erred_quantity, CAST(erred_count AS DOUBLE) AS erred_count, CAST(erred_unit_price AS DOUBLE) AS erred_unit_price, CAST(erred_total_price AS DOUBLE) AS erred_total_price, CAST(dropped_quantity AS DOUBLE) AS dropped_quantity, CAST(dropped_count AS DOUBLE) AS dropped_count, CAST(dropped_unit_price AS DOUBLE) AS dropped_unit_price, CAST(dropped_total_price AS DOUBLE) AS dropped_total_price, CAST(breached_quantity AS DOUBLE) AS breached_quantity, CAST(breached_count AS DOUBLE) AS breached_count, CAST(breached_unit_price AS DOUBLE) AS breached_unit_price, CAST(breached_total_price AS DOUBLE) AS breached_total_price FROM participant_stats)
      ON delivery_quantity, delivery_count, delivery_unit_price, delivery_total_price, signed_quantity, signed_count, signed_unit_price, signed_total_price, nullified_quantity, nullified_count, nullified_unit_price, nullified_total_price, concluded_quantity, concluded_count, concluded_unit_price, concluded_total_price, executed_quantity, executed_count, executed_unit_price, executed_total_price, erred_quantity, erred_count, erred_unit_price, erred_total_price, dropped_quantity, dropped_count, dropped_unit_price, dropped_total_price, breached_quantity, breached_count, breached_unit_price, breached_total_price INTO NAME metric VALUE value)
GROUP BY agent, relative_time, metric
HAVING count(value) > 0
