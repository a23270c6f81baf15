-- Sales with their store's labels, and stand-ins for the labels that are missing.
SELECT sales.* REPLACE (
           coalesce(category, 'General Retail') AS category,
           coalesce(sales_channel, 'Direct') AS sales_channel
       ),
       coalesce(region, 'Other / Custom') AS region,
       coalesce(store_name, sales.store_id) AS store_name,
       city
FROM sales
LEFT JOIN dim_stores ON sales.store_id = dim_stores.store_id
