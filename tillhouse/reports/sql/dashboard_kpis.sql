SELECT filter_id,
       count(sale_date) AS orders,
       (SELECT count(*) FROM sales) AS total_records,
       coalesce(sum(calculated_total), 0) AS revenue,
       coalesce(sum(gross_profit), 0) AS profit,
       CASE WHEN revenue > 0 THEN 100 * profit / revenue ELSE 0 END AS margin_pct,
       CASE WHEN orders > 0 THEN revenue / orders ELSE 0 END AS avg_order_value
FROM dashboard_filters
LEFT JOIN labelled_sales
       ON sale_date BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')
      AND (channels IS NULL OR list_contains(channels, sales_channel))
      AND (regions IS NULL OR list_contains(regions, region))
      AND (store_names IS NULL OR list_contains(store_names, store_name))
      AND (categories IS NULL OR list_contains(categories, category))
      AND (payment_methods IS NULL OR list_contains(payment_methods, payment_method))
GROUP BY filter_id
