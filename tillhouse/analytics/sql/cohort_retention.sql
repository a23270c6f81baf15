WITH placed AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales
    WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, month_start) AS INTEGER) AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       sum(calculated_total) AS revenue
FROM placed
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
