WITH counted AS (
    SELECT * FROM sales WHERE sale_date IS NOT NULL AND calculated_total IS NOT NULL
), store_years AS (
    SELECT *, unnest((SELECT list(DISTINCT year) FROM counted)) AS year FROM dim_stores
), figures AS (
    SELECT store_id, year, region,
           count(calculated_total) AS orders,
           coalesce(sum(calculated_total), 0) AS revenue,
           median(CAST(calculated_total AS DOUBLE)) AS median_order_value,
           CASE WHEN square_feet > 0 THEN CAST(100 * revenue AS HUGEINT) / square_feet END AS cents
    FROM store_years
    LEFT JOIN counted USING (store_id, year)
    GROUP BY store_id, year, region, square_feet
)
SELECT * EXCLUDE (cents),
       cents / 100 AS revenue_per_sqft,
       CASE WHEN cents IS NOT NULL THEN
           CAST(rank() OVER (PARTITION BY region, year ORDER BY cents DESC NULLS LAST) AS INTEGER)
       END AS region_rank
FROM figures
