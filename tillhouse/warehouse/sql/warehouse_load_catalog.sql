SELECT region AS store_region, category AS product_category, loyalty_tier,
       count(*) AS orders, sum(calculated_total) AS revenue, sum(gross_profit) AS profit
FROM sales
LEFT JOIN dim_stores USING (store_id)
LEFT JOIN dim_customers USING (customer_id)
GROUP BY ALL
