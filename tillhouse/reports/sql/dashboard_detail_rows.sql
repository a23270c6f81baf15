SELECT filter_id, transaction_id, sale_date, store_id, customer_id, product_id, store_name, region,
       city, category, sales_channel, payment_method, quantity, calculated_total AS revenue
FROM dashboard_filters
JOIN labelled_sales
  ON sale_date BETWEEN coalesce(start_date, '-infinity') AND coalesce(end_date, 'infinity')
 AND (channels IS NULL OR list_contains(channels, sales_channel))
 AND (regions IS NULL OR list_contains(regions, region))
 AND (store_names IS NULL OR list_contains(store_names, store_name))
 AND (categories IS NULL OR list_contains(categories, category))
 AND (payment_methods IS NULL OR list_contains(payment_methods, payment_method))
