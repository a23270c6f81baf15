WITH orphaned AS (
    SELECT 'dim_stores' AS dimension, store_id AS orphan_id, *
    FROM sales ANTI JOIN dim_stores USING (store_id)
    UNION ALL
    SELECT 'dim_products', product_id, * FROM sales ANTI JOIN dim_products USING (product_id)
    UNION ALL
    SELECT 'dim_customers', customer_id, * FROM sales ANTI JOIN dim_customers USING (customer_id)
)
SELECT dimension, orphan_id, count(*) AS orders, sum(calculated_total) AS revenue,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM orphaned
WHERE orphan_id IS NOT NULL
GROUP BY ALL
