WITH used(dimension, id, calculated_total) AS (
    SELECT 'dim_stores', store_id, calculated_total FROM sales
    UNION ALL SELECT 'dim_products', product_id, calculated_total FROM sales
    UNION ALL SELECT 'dim_customers', customer_id, calculated_total FROM sales
), listed(dimension, id) AS (
    SELECT 'dim_stores', store_id FROM dim_stores
    UNION ALL SELECT 'dim_products', product_id FROM dim_products
    UNION ALL SELECT 'dim_customers', customer_id FROM dim_customers
), orphaned AS (
    SELECT dimension, id AS orphan_id, count(*) AS orders, sum(calculated_total) AS revenue
    FROM used ANTI JOIN listed USING (dimension, id)
    GROUP BY ALL
)
SELECT dimension, orphan_id, min(id) AS member_id, count(*) AS candidates, orders, revenue
FROM orphaned
JOIN listed USING (dimension)
WHERE lower(regexp_replace(orphan_id, '[\t\n\r\p{Z}]', '', 'g'))
    = lower(regexp_replace(id, '[\t\n\r\p{Z}]', '', 'g'))
GROUP BY ALL
