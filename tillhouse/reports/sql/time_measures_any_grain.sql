WITH days AS (
    SELECT CAST(unnest(generate_series(
        make_date(min(year), 1, 1), make_date(max(year), 12, 31), INTERVAL 1 DAY
    )) AS DATE) AS day
    FROM sales
), spans AS (
    SELECT filter_id, grain, CAST(date_trunc(grain, day) AS DATE) AS period_start,
           min(day) AS first, max(day) AS last,
           first - INTERVAL 1 YEAR AS prior_first,
           if(grain <> 'day' AND last = last_day(last),
              last_day(last - INTERVAL 1 YEAR), last - INTERVAL 1 YEAR) AS prior_last
    FROM dashboard_filters, days, (VALUES ('day'), ('month'), ('quarter'), ('year')) grains(grain)
    WHERE day BETWEEN coalesce(start_date, day) AND coalesce(end_date, day)
    GROUP BY filter_id, grain, period_start
), matched AS (
    SELECT filter_id, sale_date, category, sum(calculated_total) AS amount,
           bool_or(categories IS NULL OR list_contains(categories, category)) AS selected
    FROM dashboard_filters, labelled_sales
    WHERE (channels IS NULL OR list_contains(channels, sales_channel))
      AND (regions IS NULL OR list_contains(regions, region))
      AND (store_names IS NULL OR list_contains(store_names, store_name))
      AND (payment_methods IS NULL OR list_contains(payment_methods, payment_method))
    GROUP BY ALL
), by_category AS (
    SELECT filter_id, grain, period_start, category, selected,
           sum(amount) FILTER (sale_date >= first) AS current,
           sum(amount) FILTER (year(sale_date) = year(last)) AS so_far,
           sum(amount) FILTER (sale_date BETWEEN prior_first AND prior_last) AS earlier,
           sum(current) OVER (PARTITION BY filter_id, grain, period_start) AS everything
    FROM spans JOIN matched USING (filter_id)
    WHERE sale_date BETWEEN prior_first AND last
    GROUP BY filter_id, grain, period_start, category, selected
)
SELECT filter_id, grain, period_start, category,
       sum(current) AS revenue, sum(so_far) AS ytd_revenue, sum(earlier) AS prior_year_revenue,
       coalesce((coalesce(revenue, 0) - prior_year_revenue) / nullif(prior_year_revenue, 0), 0)
           AS yoy_growth,
       coalesce(revenue / nullif(max(everything), 0), 0) AS category_share
FROM by_category
WHERE selected
GROUP BY filter_id, grain, period_start, ROLLUP (category)
HAVING coalesce(revenue, ytd_revenue, prior_year_revenue) IS NOT NULL
