SELECT month_start,
       count(*) AS orders,
       count(*) FILTER (gross_profit IS DISTINCT FROM calculated_total - total_cost) AS violations,
       count(*) - count(gross_profit) AS unknown_profit,
       count(*) FILTER (gross_profit < 0) AS losses,
       coalesce(sum(calculated_total), 0) AS revenue,
       coalesce(sum(total_cost), 0) AS cost,
       coalesce(sum(gross_profit), 0) AS profit,
       revenue - cost - profit AS gap
FROM sales
GROUP BY month_start
