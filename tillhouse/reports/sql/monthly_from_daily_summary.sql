SELECT month_start, store_id,
       count(transaction_id) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS units,
       sum(calculated_total) AS revenue,
       sum(gross_profit) AS profit,
       count(DISTINCT sale_date) AS trading_days,
       revenue / nullif(transactions, 0) AS revenue_per_transaction
FROM sales
GROUP BY month_start, store_id
