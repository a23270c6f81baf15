WITH monthly AS (
    SELECT store_id, month_start, sum(calculated_total) AS amount
    FROM sales
    WHERE sale_date IS NOT NULL AND calculated_total IS NOT NULL
    GROUP BY ALL
)
SELECT region, this_year.month_start,
       count(*) AS stores,
       sum(this_year.amount) AS revenue,
       sum(last_year.amount) AS prior_year_revenue,
       coalesce((revenue - prior_year_revenue) / nullif(prior_year_revenue, 0), 0) AS growth
FROM monthly this_year
JOIN monthly last_year USING (store_id)
JOIN dim_stores USING (store_id)
WHERE last_year.month_start = this_year.month_start - INTERVAL 1 YEAR
  AND (opened_date IS NULL OR opened_date <= last_year.month_start)
GROUP BY region, this_year.month_start
