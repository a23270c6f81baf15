WITH labels AS (
    SELECT name AS column_name, value AS label, count(*) AS orders
    FROM (UNPIVOT sales ON payment_method, sales_channel, category)
    GROUP BY ALL
)
SELECT *,
       first_value(label) OVER by_use AS usual_label,
       first_value(orders) OVER by_use AS usual_orders
FROM labels
WINDOW by_use AS (
    PARTITION BY column_name, lower(regexp_replace(label, '[\t\n\r\p{Z}]', '', 'g'))
    ORDER BY orders DESC, label
)
QUALIFY label <> usual_label
