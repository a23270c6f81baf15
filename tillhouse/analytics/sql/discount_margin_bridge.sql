SELECT supplier, year,
       sum(CAST(quantity AS BIGINT) * product.unit_price) AS list_value,
       sum(CAST(quantity AS BIGINT) * (sales.unit_price - product.unit_price)) AS price_effect,
       sum(calculated_total - CAST(quantity AS BIGINT) * sales.unit_price) AS discount_effect,
       sum(calculated_total) AS revenue,
       sum(total_cost) AS cost,
       sum(gross_profit) AS profit,
       count(*) FILTER (gross_profit < 0) AS loss_orders,
       count(*) FILTER (
           gross_profit < 0 AND sales.unit_price >= product.cost_price
       ) AS discount_loss_orders
FROM sales
JOIN dim_products product USING (product_id)
WHERE sale_date IS NOT NULL AND calculated_total IS NOT NULL
  AND product.unit_price IS NOT NULL AND product.cost_price IS NOT NULL
GROUP BY ALL
