WITH daily AS (
    SELECT sales_channel, sale_date, sum(calculated_total) AS revenue
    FROM sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT sales_channel, CAST(unnest(generate_series(
        (SELECT make_date(min(year), 1, 1) FROM sales),
        (SELECT make_date(max(year), 12, 31) FROM sales),
        INTERVAL 1 DAY
    )) AS DATE) AS calendar_date
    FROM (SELECT DISTINCT sales_channel FROM daily)
)
SELECT days.*, this_year.revenue, last_year.revenue AS prior_year_revenue
FROM days
LEFT JOIN daily this_year
       ON this_year.sales_channel IS NOT DISTINCT FROM days.sales_channel
      AND this_year.sale_date = calendar_date
LEFT JOIN daily last_year
       ON last_year.sales_channel IS NOT DISTINCT FROM days.sales_channel
      AND last_year.sale_date = calendar_date - INTERVAL 1 YEAR
