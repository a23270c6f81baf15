SELECT transaction_id, transaction_timestamp, sale_date, payment_method, sales_channel, quantity,
       sales.unit_price, discount_pct, calculated_total AS revenue, total_cost, gross_profit,
       dim_stores.store_id, store_name, city AS store_city, region AS store_region,
       dim_products.product_id, product_name, dim_products.category AS product_category,
       dim_customers.customer_id, customer_name, loyalty_tier
FROM sales
LEFT JOIN dim_stores USING (store_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_customers USING (customer_id)
