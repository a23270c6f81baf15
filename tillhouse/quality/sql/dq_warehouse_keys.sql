WITH keyed(table_name, key) AS (
    SELECT 'dim_stores', [store_id] FROM dim_stores
    UNION ALL SELECT 'dim_products', [product_id] FROM dim_products
    UNION ALL SELECT 'dim_customers', [customer_id] FROM dim_customers
    UNION ALL SELECT 'fact_sales', [transaction_id] FROM sales
    UNION ALL
    SELECT DISTINCT 'agg_daily_sales', [CAST(sale_date AS VARCHAR), store_id, sales_channel]
    FROM sales
    UNION ALL
    SELECT DISTINCT 'agg_category_performance', [category, CAST(month_start AS VARCHAR)] FROM sales
)
SELECT table_name,
       CAST(coalesce(sum(copies), 0) AS BIGINT) AS total_rows,
       count(*) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (list_count(key) < len(key)) AS null_keys,
       repeated_keys + null_keys = 0 AS passed
FROM unnest([
    'dim_stores', 'dim_products', 'dim_customers',
    'fact_sales', 'agg_daily_sales', 'agg_category_performance'
]) all_tables(table_name)
LEFT JOIN (SELECT *, count(*) AS copies FROM keyed GROUP BY ALL) USING (table_name)
GROUP BY table_name
