WITH daily AS (
    SELECT region, sale_date, sum(calculated_total) AS amount
    FROM sales
    LEFT JOIN dim_stores USING (store_id)
    WHERE sale_date IS NOT NULL AND sales_channel IN ('Web', 'App')
    GROUP BY ALL
), days AS (
    SELECT region, CAST(unnest(
        generate_series(DATE '2024-03-01', DATE '2025-02-28', INTERVAL 1 DAY)
    ) AS DATE) AS calendar_date
    FROM (SELECT DISTINCT region FROM daily)
)
SELECT days.region, calendar_date,
       sum(amount) FILTER (sale_date = calendar_date) AS revenue,
       sum(amount) AS ytd_revenue
FROM days
LEFT JOIN daily
       ON days.region IS NOT DISTINCT FROM daily.region
      AND year(sale_date) = year(calendar_date)
      AND sale_date <= calendar_date
GROUP BY days.region, calendar_date
