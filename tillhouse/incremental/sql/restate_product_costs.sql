WITH delivered AS (
    SELECT * FROM product_reload QUALIFY row_seq = min(row_seq) OVER (PARTITION BY product_id)
)
SELECT product_id, sales.category AS old_category, delivered.category AS new_category,
       count(*) AS orders,
       sum(gross_profit) AS old_profit,
       sum(calculated_total - quantity * CAST(delivered.cost_price AS DECIMAL(20, 2))) AS new_profit
FROM sales
LEFT JOIN delivered USING (product_id)
WHERE sales.category IS DISTINCT FROM delivered.category
   OR sales.cost_price IS DISTINCT FROM delivered.cost_price
GROUP BY ALL
