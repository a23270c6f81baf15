SELECT transaction_id, transaction_timestamp, sale_date, store_id, customer_id, product_id,
       quantity, unit_price, discount_pct, calculated_total AS revenue, total_cost, gross_profit,
       payment_method, sales_channel
FROM sales
WHERE sale_date BETWEEN '2023-11-15' AND '2024-02-29'
