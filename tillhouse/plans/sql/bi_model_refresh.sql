WITH totals AS (
    SELECT month_start, category,
           sum(calculated_total) AS revenue, sum(total_cost) AS cost, sum(gross_profit) AS profit,
           CAST(sum(quantity) AS BIGINT) AS units, count(*) AS orders
    FROM sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), measured AS (
    SELECT *,
           coalesce(profit / nullif(revenue, 0), 0) AS margin_ratio,
           coalesce(revenue / orders, 0) AS avg_order_value,
           units / orders AS units_per_order,
           (SELECT sum(other.revenue) FROM totals other
            WHERE other.category IS NOT DISTINCT FROM totals.category
              AND year(other.month_start) = year(totals.month_start)
              AND other.month_start <= totals.month_start) AS ytd_revenue,
           (SELECT sum(other.revenue) FROM totals other
            WHERE other.category IS NOT DISTINCT FROM totals.category
              AND other.month_start = totals.month_start - INTERVAL 1 YEAR) AS prior_year_revenue
    FROM totals
)
SELECT *,
       coalesce(
           (coalesce(revenue, 0) - prior_year_revenue) / nullif(prior_year_revenue, 0), 0
       ) AS yoy_growth,
       coalesce(
           revenue / nullif(sum(revenue) OVER (PARTITION BY month_start), 0), 0
       ) AS category_share
FROM measured
