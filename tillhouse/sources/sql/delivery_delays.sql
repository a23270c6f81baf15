WITH weeks AS (
    SELECT store_id,
           CAST(ceil((delivered_on - sale_date) / 7) AS BIGINT) AS weeks_to_delivery,
           count(*) AS orders,
           sum(calculated_total) AS revenue
    FROM sales
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(orders) OVER (PARTITION BY store_id ORDER BY weeks_to_delivery)
           / sum(orders) OVER (PARTITION BY store_id) AS share_delivered
FROM weeks
