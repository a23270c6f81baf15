WITH checked_fact AS (
    SELECT transaction_id, transaction_timestamp, store_id, customer_id, product_id, quantity,
           unit_price, discount_pct, total_amount, payment_method, sales_channel,
           calculated_total, total_cost, gross_profit
    FROM sales
), filled AS (
    SELECT 'fact_sales' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM checked_fact
    UNION ALL BY NAME
    SELECT 'dim_stores' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_stores
    UNION ALL BY NAME
    SELECT 'dim_products' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM dim_products
    UNION ALL BY NAME
    SELECT 'dim_customers' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM dim_customers
)
SELECT table_name, name AS column_name, total_rows,
       total_rows - value AS null_rows,
       coalesce(null_rows / nullif(total_rows, 0), 0) AS null_rate,
       20 * null_rows <= total_rows AS nulls_passed,
       total_rows >= 10 AS rows_passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, total_rows)))
