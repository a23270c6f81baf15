SELECT category, year, month,
       count(transaction_id) AS transactions_count,
       sum(calculated_total) AS category_revenue,
       sum(gross_profit) AS category_profit
FROM sales
GROUP BY ALL
