SELECT loyalty_tier, gender, payment_method,
       count(*) AS orders,
       sum(calculated_total) AS revenue,
       sum(gross_profit) AS profit,
       coalesce(profit / nullif(revenue, 0), 0) AS margin_ratio
FROM sales
JOIN dim_stores USING (store_id)
JOIN dim_customers USING (customer_id)
WHERE region IN ('Coast', 'Lakes', 'Delta')
  AND square_feet >= 10000
  AND category IN ('Gadgets', 'Cookware', 'Pantry')
  AND loyalty_tier IN ('Select', 'Elite')
GROUP BY loyalty_tier, gender, payment_method
