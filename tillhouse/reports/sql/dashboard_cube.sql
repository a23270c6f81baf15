SELECT CAST(grouping(year, region, category, sales_channel) AS INTEGER) AS level,
       year, region, category, sales_channel,
       count(*) AS orders,
       count(DISTINCT customer_id) AS customers,
       sum(calculated_total) AS revenue
FROM labelled_sales
GROUP BY CUBE (year, region, category, sales_channel)
HAVING count(*) > 0
