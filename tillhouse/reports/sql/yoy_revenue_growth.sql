WITH monthly AS (
    SELECT store_id, month_start, sum(calculated_total) AS revenue,
           CAST(month_start + INTERVAL 1 YEAR AS DATE) AS a_year_on
    FROM sales
    WHERE sale_date IS NOT NULL
    GROUP BY store_id, month_start
)
SELECT coalesce(this_year.store_id, last_year.store_id) AS store_id,
       coalesce(this_year.month_start, last_year.a_year_on) AS month_start,
       this_year.revenue,
       last_year.revenue AS prior_year_revenue,
       coalesce(
           (coalesce(this_year.revenue, 0) - last_year.revenue) / nullif(last_year.revenue, 0), 0
       ) AS yoy_growth
FROM monthly this_year
FULL JOIN monthly last_year
       ON this_year.store_id IS NOT DISTINCT FROM last_year.store_id
      AND this_year.month_start = last_year.a_year_on
WHERE coalesce(this_year.month_start, last_year.a_year_on) <= (SELECT max(month_start) FROM sales)
