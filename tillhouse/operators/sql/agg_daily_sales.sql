-- The mean is rounded in whole cents, since dividing decimals would go through a double.
SELECT sale_date, store_id, sales_channel,
       count(transaction_id) AS total_transactions,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       sum(calculated_total) AS total_revenue,
       sum(gross_profit) AS total_gross_profit,
       CAST(
           sign(total_revenue) * (
               (CAST(200 * abs(total_revenue) AS HUGEINT) + count(calculated_total))
               // (2 * count(calculated_total))
           ) AS DECIMAL(28, 0)
       ) * 0.01 AS avg_order_value
FROM sales
GROUP BY sale_date, store_id, sales_channel
