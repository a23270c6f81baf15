WITH ranked AS (
    SELECT month_start, sales.category,
           CAST(row_number() OVER (
               PARTITION BY month_start, sales.category
               ORDER BY sum(calculated_total) DESC, product_id
           ) AS INTEGER) AS position,
           product_id, product_name,
           sum(calculated_total) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
    FROM sales
    JOIN dim_products USING (product_id)
    WHERE sale_date IS NOT NULL AND calculated_total IS NOT NULL
    GROUP BY month_start, sales.category, product_id, product_name
)
SELECT ranked.*, earlier.position AS previous_position
FROM ranked
LEFT JOIN ranked earlier
       ON earlier.product_id = ranked.product_id
      AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
WHERE ranked.position <= 5
