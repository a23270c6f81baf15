WITH totals AS (
    SELECT year, region, category, sum(calculated_total) AS revenue
    FROM sales
    LEFT JOIN dim_stores USING (store_id)
    WHERE sale_date IS NOT NULL AND sales_channel = 'Shop'
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY year, region) AS all_revenue,
       coalesce(revenue / nullif(all_revenue, 0), 0) AS share
FROM totals
QUALIFY category IN ('Gadgets', 'Footwear', 'Stationery')
