WITH sold AS (
    SELECT store_id, sale_date AS calendar_date, sum(calculated_total) AS amount
    FROM sales
    WHERE sale_date IS NOT NULL AND store_id IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT store_id, CAST(unnest(
        generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)
    ) AS DATE) AS calendar_date
    FROM sold
    GROUP BY store_id
)
SELECT store_id, calendar_date,
       coalesce(amount, 0) AS revenue,
       sum(revenue) OVER (in_order ROWS 6 PRECEDING) AS revenue_7d,
       CASE WHEN count(*) OVER earlier = 28 THEN avg(revenue) OVER earlier END AS mean_28d,
       CASE WHEN min(revenue) OVER earlier < max(revenue) OVER earlier
            THEN (revenue - mean_28d) / stddev_samp(revenue) OVER earlier
       END AS z_score
FROM days
LEFT JOIN sold USING (store_id, calendar_date)
WINDOW in_order AS (PARTITION BY store_id ORDER BY calendar_date),
       earlier AS (
           PARTITION BY store_id ORDER BY calendar_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
       )
