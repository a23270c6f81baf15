WITH totals AS (
    SELECT store_id, product_id, sum(calculated_total) AS revenue
    FROM sales
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
), running AS (
    SELECT *,
           sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id) AS so_far,
           sum(revenue) OVER (PARTITION BY store_id) AS total
    FROM totals
)
SELECT store_id, product_id, revenue, so_far / total AS cumulative_share,
       CASE
           WHEN so_far - revenue < 0.80 * total THEN 'A'
           WHEN so_far - revenue < 0.95 * total THEN 'B'
           ELSE 'C'
       END AS abc_class
FROM running
