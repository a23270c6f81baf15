WITH customers AS (
    SELECT customer_id,
           CAST(max(max(sale_date)) OVER () - max(sale_date) AS INTEGER) AS recency_days,
           count(DISTINCT sale_date) AS frequency,
           coalesce(sum(calculated_total), 0) AS monetary,
           count(*) OVER () AS everyone
    FROM sales
    WHERE sale_date IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * EXCLUDE (everyone),
       CAST(1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // everyone AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // everyone AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // everyone AS INTEGER) AS m_score
FROM customers
