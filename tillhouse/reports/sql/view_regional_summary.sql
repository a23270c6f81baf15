SELECT region, city,
       count(DISTINCT transaction_id) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       sum(calculated_total) AS total_revenue,
       sum(gross_profit) AS total_profit,
       avg(calculated_total) AS avg_order_value
FROM sales
JOIN dim_stores USING (store_id)
GROUP BY ALL
