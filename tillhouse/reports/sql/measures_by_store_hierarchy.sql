SELECT CASE grouping(region, city, dim_stores.store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'region' ELSE 'total'
       END AS grain,
       region, city, dim_stores.store_id,
       sum(calculated_total) AS revenue,
       sum(total_cost) AS cost,
       sum(gross_profit) AS profit,
       CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS orders,
       coalesce(profit / nullif(revenue, 0), 0) AS margin_ratio,
       coalesce(revenue / orders, 0) AS avg_order_value,
       units / orders AS units_per_order
FROM sales
LEFT JOIN dim_stores ON sales.store_id = dim_stores.store_id
GROUP BY ROLLUP (region, city, dim_stores.store_id)
HAVING count(*) > 0
