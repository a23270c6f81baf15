WITH neighbours AS (
    SELECT customer_id,
           lag(sales_channel) OVER in_order AS from_channel,
           sales_channel AS to_channel,
           epoch_us(transaction_timestamp) - lag(epoch_us(transaction_timestamp)) OVER in_order
               AS gap
    FROM labelled_sales
    WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id NULLS FIRST
    )
)
SELECT from_channel, to_channel,
       count(*) AS moves,
       count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share,
       avg(gap) / 86400e6 AS avg_gap_days
FROM neighbours
WHERE gap > 0
GROUP BY from_channel, to_channel
