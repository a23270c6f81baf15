WITH known_then AS (
    SELECT * FROM sales_batches
    WHERE delivered_on < '2025-09-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
), earlier AS (
    SELECT {sale_date: CAST(transaction_timestamp AS DATE), store_id: store_id,
            sales_channel: sales_channel} AS cell,
           count(*) AS stored_orders,
           sum(round(quantity * CAST(unit_price AS DECIMAL(20, 2)) * (1 - discount_pct), 2))
               AS stored_revenue
    FROM known_then
    WHERE quantity > 0 AND total_amount > 0
    GROUP BY ALL
), later AS (
    SELECT struct_pack(sale_date, store_id, sales_channel) AS cell,
           count(*) AS current_orders, sum(calculated_total) AS current_revenue
    FROM sales
    GROUP BY ALL
)
SELECT unnest(cell),
       CASE
           WHEN stored_orders IS NULL THEN 'missing'
           WHEN current_orders IS NULL THEN 'surplus'
           ELSE 'changed'
       END AS status,
       stored_orders, stored_revenue, current_orders, current_revenue
FROM earlier
FULL JOIN later USING (cell)
WHERE stored_orders IS DISTINCT FROM current_orders
   OR stored_revenue IS DISTINCT FROM current_revenue
