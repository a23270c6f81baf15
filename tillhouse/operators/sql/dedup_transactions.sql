SELECT * EXCLUDE (delivered_on),
       count(*) OVER same_id AS copies,
       count(DISTINCT (
           transaction_timestamp, store_id, customer_id, product_id, quantity, unit_price,
           discount_pct, total_amount, payment_method, sales_channel
       )) OVER same_id AS versions
FROM sales_batches
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
