WITH days AS (
    SELECT CAST(unnest(generate_series(
        make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY
    )) AS DATE) AS calendar_date
    FROM sales
)
SELECT calendar_date,
       CAST(year(calendar_date) AS INTEGER) AS year,
       CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month,
       dayname(calendar_date) AS day_of_week,
       CAST(calendar_date - INTERVAL 1 YEAR AS DATE) AS prior_year_date,
       EXISTS (SELECT 1 FROM sales WHERE sale_date = calendar_date) AS has_sales
FROM days
