WITH used(dimension, member_id, stand_in, orders) AS (
    SELECT 'dim_stores', store_id, 'Other / Custom', count(*) FROM sales GROUP BY store_id
    UNION ALL
    SELECT 'dim_products', product_id, 'General Retail', count(*) FROM sales GROUP BY product_id
    UNION ALL SELECT 'dim_customers', customer_id, NULL, count(*) FROM sales GROUP BY customer_id
), earlier(dimension, member_id, was_listed) AS (
    SELECT 'dim_stores', store_id, true FROM dim_stores
    UNION ALL SELECT 'dim_products', product_id, true FROM dim_products
    UNION ALL SELECT 'dim_customers', customer_id, true FROM dim_customers
), delivered(dimension, member_id, own_name, own_label, is_listed) AS (
    SELECT 'dim_stores', store_id, store_name, region, true FROM dim_stores
    UNION ALL
    SELECT 'dim_products', product_id, product_name, category, true FROM product_reload
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY product_id)
    UNION ALL
    SELECT 'dim_customers', customer_id, customer_name, loyalty_tier, true FROM customer_reload
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY customer_id)
)
SELECT dimension, member_id,
       if(is_listed, own_name, member_id) AS member_name,
       if(is_listed, own_label, stand_in) AS label,
       is_listed IS NULL AS inferred,
       CASE WHEN was_listed THEN false WHEN orders > 0 THEN true END AS was_inferred,
       coalesce(orders, 0) AS orders
FROM (SELECT * FROM delivered FULL JOIN used USING (dimension, member_id))
LEFT JOIN earlier USING (dimension, member_id)
WHERE member_id IS NOT NULL
