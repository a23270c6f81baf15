SELECT transaction_id, store_id, file_name, total_amount,
       calculated_total AS revenue,
       total_amount - calculated_total AS difference,
       CASE
           WHEN revenue IS NULL THEN 'not_computable'
           WHEN abs(difference) = 0.01 THEN 'rounding'
           WHEN total_amount = quantity * CAST(unit_price AS DECIMAL(20, 2)) THEN 'discount_ignored'
           ELSE 'other'
       END AS cause
FROM sales
WHERE calculated_total IS DISTINCT FROM total_amount
