WITH fitted AS (
    SELECT category, count(*) AS orders,
           count(DISTINCT discount_pct) > 1 AS discount_varies,
           count(DISTINCT quantity) > 1 AS quantity_varies,
           regr_intercept(quantity, discount_pct) AS intercept,
           regr_slope(quantity, discount_pct) AS slope,
           regr_r2(quantity, discount_pct) AS r_squared
    FROM labelled_sales
    WHERE discount_pct >= 0 AND discount_pct < 1
    GROUP BY category
)
SELECT category, orders,
       CASE WHEN discount_varies THEN intercept END AS intercept,
       CASE WHEN discount_varies THEN slope END AS slope,
       CASE WHEN discount_varies AND quantity_varies THEN r_squared END AS r_squared
FROM fitted
